SELECT run_id, scenario, metric, observed,
       100 * (observed - first_value(observed) OVER runs) / nullif(first_value(observed) OVER runs, 0)
           AS baseline_change_pct,
       100 * (observed - lag(observed) OVER runs) / nullif(lag(observed) OVER runs, 0) AS previous_change_pct
FROM {{load_run_metrics}}
JOIN (SELECT run_id, scenario, min(sent_at) AS began FROM load_samples GROUP BY ALL) USING (run_id, scenario)
WHERE metric IN ('requests_per_second', 'error_rate', 'mean_ms', 'p95_ms')
WINDOW runs AS (PARTITION BY scenario, metric ORDER BY began, run_id)
