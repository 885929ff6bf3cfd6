WITH figures AS {{service_days}}
SELECT d.service, d.day, 100 * d.errors / d.requests AS error_rate_pct, d.p95 / 1000 AS p95_ms, d.p99 / 1000 AS p99_ms,
       200 * d.errors * b.requests <= (200 * b.errors + b.requests) * d.requests AS errors_ok,
       d.p95 <= 1.3 * b.p95 AS p95_ok, d.p99 <= 1.5 * b.p99 AS p99_ok, d.refused,
       CASE WHEN d.refused > 0 THEN 'rollback' WHEN false IN (errors_ok, p95_ok, p99_ok) THEN 'stop'
            WHEN errors_ok AND p95_ok AND p99_ok THEN 'go' ELSE 'unknown' END AS verdict
FROM figures d LEFT JOIN figures b ON b.service = d.service AND b.day IS NULL
WHERE d.day IS NOT NULL
