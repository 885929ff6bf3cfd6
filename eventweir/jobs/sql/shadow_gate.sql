WITH figures AS (
    SELECT service, day + later AS day, bool_or(later = 0) AS active, count(*) AS requests,
           count(*) FILTER (status_code >= 500) AS errors,
           count(*) FILTER (network_error IN ('refused', 'tls')) AS failures,
           quantile_cont(duration_us, 0.99)::DECIMAL(24, 2) AS p99
    FROM {{dated_requests}}, (VALUES (0), (1)) shifts(later) GROUP BY 1, 2
)
SELECT s.service[:-8] AS service, s.day, 100 * p.errors / p.requests AS primary_error_pct,
       100 * s.errors / s.requests AS shadow_error_pct, p.p99 / 1000 AS primary_p99_ms, s.p99 / 1000 AS shadow_p99_ms,
       s.failures AS connection_failures,
       coalesce(100 * abs(s.errors * p.requests - p.errors * s.requests) <= s.requests * p.requests
                AND 5 * abs(s.p99 - p.p99) <= p.p99 AND s.failures = 0, false) AS passed
FROM figures s LEFT JOIN figures p ON p.service || '-shadow' = s.service AND p.day = s.day
WHERE ends_with(s.service, '-shadow') AND s.active
