SELECT *, CASE WHEN least(burn_5m, burn_1h) > 14.4 THEN 'P1' WHEN least(burn_30m, burn_6h) > 6 THEN 'P2'
               ELSE 'none' END AS severity
FROM (
    SELECT service, minute_start,
           1000 * sum(bad) OVER five / sum(valid) OVER five AS burn_5m,
           1000 * sum(bad) OVER thirty / sum(valid) OVER thirty AS burn_30m,
           1000 * sum(bad) OVER one_hour / sum(valid) OVER one_hour AS burn_1h,
           1000 * sum(bad) OVER six_hours / sum(valid) OVER six_hours AS burn_6h
    FROM (SELECT service, date_trunc('minute', utc) AS minute_start, count(*) AS valid, count(*) FILTER (is_bad) AS bad
          FROM {{valid_requests}} GROUP BY ALL)
    WINDOW five AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 4 MINUTES PRECEDING),
           thirty AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 29 MINUTES PRECEDING),
           one_hour AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 59 MINUTES PRECEDING),
           six_hours AS (PARTITION BY service ORDER BY minute_start RANGE INTERVAL 359 MINUTES PRECEDING)
)
