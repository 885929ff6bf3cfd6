SELECT coalesce(service, '') AS service, split_part(request_path, '?', 1) AS endpoint, day, count(*) AS requests,
       count(*) / 86400 AS requests_per_second, count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       quantile_cont(duration_us, 0.5) / 1000 AS p50_ms, quantile_cont(duration_us, 0.9) / 1000 AS p90_ms,
       quantile_cont(duration_us, 0.99) / 1000 AS p99_ms, quantile_cont(duration_us, 0.999) / 1000 AS p999_ms
FROM {{dated_requests}} GROUP BY 1, 2, 3
