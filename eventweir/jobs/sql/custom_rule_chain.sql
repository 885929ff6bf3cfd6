SELECT event_id,
       CASE WHEN event_type = 'heartbeat' THEN 'trusted'
            WHEN epoch_us(created_at) // 1000 - 86400000 > occurred_at THEN 'stale'
            WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN strlen(payload) >= 102400 THEN 'too_large' END AS decided_by,
       coalesce(decided_by = 'trusted', true) AS accepted
FROM raw_events
