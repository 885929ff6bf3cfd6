SELECT tick::DATE AS day, arg_max(total_requests, tick) AS total_requests, max(requests_per_second) AS peak_rps,
       max(p95_ms) AS peak_p95_ms, avg(success_pct) AS mean_success_pct,
       max(bytes_in_per_second) AS peak_bytes_per_second, max(mean_payload_bytes) AS peak_payload_bytes
FROM (
    FROM {{traffic_timeline}}
    UNION ALL BY NAME FROM {{latency_histogram_quantiles}}
    UNION ALL BY NAME FROM {{total_requests_fallback}}
)
GROUP BY 1
