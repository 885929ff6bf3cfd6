WITH increases AS {{tick_increases}}
SELECT dimension, label_value, tick, sum(increase) / 30 AS requests_per_second FROM (
    SELECT 'entrypoint' AS dimension, entrypoint AS label_value, * FROM increases
    WHERE metric = 'entrypoint_requests_total'
    UNION ALL SELECT 'code', code, * FROM increases WHERE metric = 'entrypoint_requests_total'
    UNION ALL SELECT 'service', service, * FROM increases WHERE metric = 'service_requests_total'
) GROUP BY ALL
