SELECT event_type, grace_seconds, count(*) FILTER (window_start + 60000 + 1000 * grace_seconds <= stream_time) AS lost,
       count(*) AS events, lost / count(*) AS lost_share
FROM {{clocked_events}}, (VALUES (0), (60), (300), (3600), (86400)) periods(grace_seconds)
GROUP BY event_type, grace_seconds
