SELECT *, 1 - bad_requests / valid_requests AS availability, 1000 * bad_requests / valid_requests AS budget_consumed,
       43.2 * budget_consumed AS minutes_consumed, 1000 * bad_requests <= valid_requests AS meets_slo
FROM (
    SELECT DISTINCT service, day, count(*) OVER recent AS valid_requests,
           count(*) FILTER (is_bad) OVER recent AS bad_requests
    FROM {{valid_requests}} WINDOW recent AS (PARTITION BY service ORDER BY age RANGE 29 PRECEDING)
)
