SELECT service, date_trunc('hour', utc) AS hour_start,
       CASE WHEN duration_us <= 300000 THEN '0.3' WHEN duration_us <= 1200000 THEN '1.2'
            WHEN duration_us <= 5000000 THEN '5' ELSE '+Inf' END AS bucket,
       count(*) AS requests,
       first(trace_id ORDER BY duration_us DESC, log_id) FILTER (trace_id IS NOT NULL) AS trace_id,
       max(duration_us) FILTER (trace_id IS NOT NULL) AS duration_us
FROM {{dated_requests}} WHERE service IS NOT NULL AND duration_us > 200000 GROUP BY 1, 2, 3
