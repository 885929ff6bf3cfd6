SELECT service, time_bucket(INTERVAL 10 SECONDS, utc) AS period_start, count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 500 AND 599) / count(*) AS server_error_ratio,
       count(network_error) / count(*) AS network_error_ratio,
       server_error_ratio > 0.5 OR network_error_ratio > 0.3 AS tripped
FROM {{dated_requests}} WHERE service IS NOT NULL GROUP BY 1, 2
