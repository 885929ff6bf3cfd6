SELECT run_id, scenario, count(*) AS requests, count(*) FILTER (status_code IN (200, 202)) AS succeeded,
       count(*) FILTER (status_code = 429) AS rate_limited, count(*) FILTER (status_code = 503) AS unavailable,
       count(*) FILTER (status_code NOT BETWEEN 200 AND 399) / count(*) AS error_rate,
       count(*) / nullif((epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6, 0) AS requests_per_second,
       100 * requests_per_second / 167 AS pct_of_target, avg(ms) AS mean_ms, min(ms) AS min_ms,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.9) AS p90_ms, quantile_cont(ms, 0.95) AS p95_ms,
       quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms,
       CASE WHEN requests >= 10000 AND error_rate < 0.01 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM (SELECT *, duration_us / 1000 AS ms FROM load_samples) GROUP BY run_id, scenario
