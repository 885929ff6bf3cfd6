SELECT event_type, window_start, count(*) AS event_count
FROM (
    SELECT *, occurred_at - (occurred_at % 60000 + 60000) % 60000 AS window_start
    FROM {{surviving_events}} WHERE scope = 'all'
    QUALIFY window_start + 60000 > max(occurred_at) OVER (PARTITION BY event_type ORDER BY arrival)
)
GROUP BY ALL
