-- Each service's figures on each day after the baseline week, and under a null day for that week.
SELECT service, CASE WHEN age >= 7 THEN day END AS day, count(*) AS requests,
       count(*) FILTER (status_code >= 500) AS errors, count(*) FILTER (network_error = 'refused') AS refused,
       quantile_cont(duration_us, 0.95)::DECIMAL(24, 2) AS p95, quantile_cont(duration_us, 0.99)::DECIMAL(24, 2) AS p99
FROM {{dated_requests}} WHERE service IS NOT NULL GROUP BY 1, 2
