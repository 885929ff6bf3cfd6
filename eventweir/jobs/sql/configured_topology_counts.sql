WITH events AS {{arrived_events}}, survivors AS {{surviving_events}}, grouped AS (
    SELECT 'plain' AS definition, event_type AS group_value, 60000 AS size, arrival, occurred_at FROM events
    UNION ALL SELECT 'commerce', event_type, 300000, arrival, occurred_at FROM survivors WHERE scope = 'shop'
    UNION ALL SELECT 'beats', payload, 3600000, arrival, occurred_at FROM survivors
              WHERE scope = 'all' AND event_type = 'heartbeat'
    UNION ALL SELECT 'ids', event_id, 60000, arrival, occurred_at FROM events
)
SELECT definition, group_value, window_start, count(*) AS event_count
FROM (
    SELECT *, occurred_at - (occurred_at % size + size) % size AS window_start FROM grouped
    QUALIFY window_start + size > max(occurred_at) OVER (PARTITION BY definition, group_value ORDER BY arrival)
)
GROUP BY ALL
