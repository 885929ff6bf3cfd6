WITH RECURSIVE figures AS {{service_days}}, calendar AS (
    SELECT unnest(generate_series(min(day) + 7, max(day), INTERVAL 1 DAY))::DATE AS day FROM {{dated_requests}}
), judged AS (
    SELECT c.service, calendar.day,
           coalesce(200 * d.errors * b.requests <= (200 * b.errors + b.requests) * d.requests
                    AND d.p95 <= 1.3 * b.p95 AND d.p99 <= 1.5 * b.p99 AND d.refused = 0, false) AS clean
    FROM (SELECT DISTINCT service FROM figures WHERE ends_with(service, '-canary')) c CROSS JOIN calendar
    LEFT JOIN figures d ON d.service = c.service AND d.day = calendar.day
    LEFT JOIN figures b ON b.service || '-canary' = c.service AND b.day IS NULL
), walk(service, day, clean, stage, streak) AS (
    SELECT service, min(day) - 1, NULL::BOOLEAN, 1, 0 FROM judged GROUP BY service
    UNION ALL
    SELECT service, day, clean, stage + promoted::INT, CASE WHEN clean AND NOT promoted THEN streak + 1 ELSE 0 END
    FROM (SELECT j.*, stage, streak, j.clean AND coalesce(streak + 1 >= [1, 1, 2, 2][stage], false) AS promoted
          FROM walk w JOIN judged j ON j.service = w.service AND j.day = w.day + 1)
)
SELECT service, day, clean, [5, 10, 25, 50, 100][stage] AS earned_pct FROM walk WHERE clean IS NOT NULL
