SELECT run_id, scenario, metric, observed, bound::DOUBLE AS bound, coalesce(observed < bound, false) AS passed
FROM {{load_run_metrics}} JOIN (
    VALUES ('sustained', 'error_rate', 0.005), ('sustained', 'p95_ms', 300), ('sustained', 'p99_ms', 1000),
           ('burst', 'error_rate', 0.05), ('burst', 'p95_ms', 2000),
           ('other', 'error_rate', 0.01), ('other', 'p95_ms', 500), ('other', 'p99_ms', 2000),
           ('other', 'rate_limited', 100)
) bounds(kind, metric, bound) USING (metric)
WHERE kind = CASE WHEN scenario IN ('sustained', 'burst') THEN scenario ELSE 'other' END
