SELECT service, day - (age % 7)::INT AS period_start,
       100 * count(*) FILTER (status_code >= 500) / count(*) AS error_rate_pct,
       quantile_cont(duration_us, 0.5) / 1000 AS p50_ms, quantile_cont(duration_us, 0.95) / 1000 AS p95_ms,
       quantile_cont(duration_us, 0.99) / 1000 AS p99_ms, count(*) / 604800 AS rps_avg, max(in_second) AS rps_peak,
       coalesce(sum(duration_us), 0) / 1e6 / 604800 AS connection_count_avg
FROM (SELECT *, count(*) OVER (PARTITION BY service, date_trunc('second', utc)) AS in_second FROM {{dated_requests}})
WHERE service IS NOT NULL GROUP BY ALL
