SELECT metric, series, date_trunc('hour', utc) AS hour_start, count(*) AS samples,
       coalesce(sum(CASE WHEN value < earlier THEN value ELSE value - earlier END), 0) AS increase,
       count(*) FILTER (value < earlier) AS resets
FROM (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY utc) AS earlier FROM {{named_readings}})
WHERE ends_with(metric, '_total') OR ends_with(metric, '_bucket') GROUP BY ALL
