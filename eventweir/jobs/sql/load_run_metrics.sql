-- The measures of each load run, one per row.
SELECT run_id, scenario,
       unnest(['requests_per_second', 'error_rate', 'mean_ms', 'p95_ms', 'p99_ms', 'rate_limited']) AS metric,
       unnest([requests_per_second, error_rate, mean_ms, p95_ms, p99_ms, rate_limited]) AS observed
FROM {{load_run_report}}
