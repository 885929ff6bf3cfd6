-- Each event with its minute and its type's clock on arrival.
SELECT *, occurred_at - (occurred_at % 60000 + 60000) % 60000 AS window_start,
       max(occurred_at) OVER earlier AS stream_time, coalesce(window_start + 60000 <= stream_time, false) AS late
FROM {{arrived_events}}
WINDOW earlier AS (PARTITION BY event_type ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
