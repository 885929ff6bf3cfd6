SELECT tick, arg_min(metric, place) AS source_metric, arg_min(total, place) AS total_requests
FROM {{tick_totals}}
JOIN (VALUES ('entrypoint_requests_total', 1), ('service_requests_total', 2), ('http_requests_total', 3))
     preference(metric, place) USING (metric)
GROUP BY tick
