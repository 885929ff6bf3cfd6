SELECT event_type, window_start, count(*) AS event_count FROM {{clocked_events}} WHERE NOT late GROUP BY 1, 2
QUALIFY window_start < max(window_start) OVER (PARTITION BY event_type)
