WITH accepted AS (
    SELECT *, occurred_at - (occurred_at % 60000 + 60000) % 60000 AS window_start,
           coalesce(window_start + 60000 <= max(occurred_at) OVER earlier, false) AS late,
           length(event_id) <= 255 AND length(event_type) <= 255
               AND event_id NOT IN (SELECT event_id FROM raw_events) AS inserted
    FROM {{judged_requests}} WHERE status = 202
    WINDOW earlier AS (PARTITION BY event_type ORDER BY received_at, request_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT event_type, window_start, count(*) FILTER (NOT late) AS event_count, count(*) FILTER (late) AS late_count,
       count(*) FILTER (inserted) AS inserted_count
FROM accepted GROUP BY ALL
