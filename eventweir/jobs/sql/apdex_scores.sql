SELECT service, day, count(*) FILTER (duration_us < 200000) AS satisfied,
       count(*) FILTER (duration_us BETWEEN 200000 AND 800000) AS tolerating,
       count(*) FILTER (duration_us > 800000) AS frustrated,
       (satisfied + tolerating / 2) / count(*) AS apdex,
       20 * satisfied + 10 * tolerating >= 19 * count(*) AS meets_target
FROM {{dated_requests}} WHERE service IS NOT NULL AND duration_us IS NOT NULL GROUP BY 1, 2
