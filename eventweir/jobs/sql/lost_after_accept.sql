WITH deliveries AS (
    SELECT string_split(header.value, '-')[2] AS trace_id, appended_at
    FROM (SELECT unnest(headers) AS header, appended_at FROM topic_records) WHERE header.name = 'traceparent'
)
SELECT log_id, l.trace_id, min(appended_at) AS delivered_at,
       CASE WHEN delivered_at IS NULL THEN 'lost' ELSE 'delayed' END AS state
FROM access_logs l LEFT JOIN deliveries d ON d.trace_id = l.trace_id AND appended_at >= started_at
WHERE request_path = '/v1/events' AND status_code = 202 AND l.trace_id IS NOT NULL
GROUP BY log_id, l.trace_id, started_at
HAVING delivered_at IS NULL OR epoch_us(delivered_at) - epoch_us(started_at) > 30000000
