WITH first_of_id AS (
    SELECT *, occurred_at - (occurred_at % 86400000 + 86400000) % 86400000 AS window_start
    FROM {{arrived_events}} JOIN {{user_records}} USING (partition_id, record_offset)
    QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
), first_of_user AS (
    FROM first_of_id QUALIFY arrival = min(arrival) OVER (PARTITION BY user_id, event_type, window_start)
)
SELECT event_type, window_start, count(*) AS active_users
FROM first_of_user
GROUP BY ALL
