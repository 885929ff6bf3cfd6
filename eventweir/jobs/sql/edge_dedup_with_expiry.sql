WITH RECURSIVE copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival) AS copy_no
    FROM {{arrived_events}} WHERE event_id <> ''
), walk(partition_id, record_offset, event_id, copy_no, is_duplicate, claimed_at) AS (
    SELECT partition_id, record_offset, event_id, copy_no, false, appended_at FROM copies WHERE copy_no = 1
    UNION ALL
    SELECT c.partition_id, c.record_offset, c.event_id, c.copy_no,
           epoch_us(appended_at) - epoch_us(claimed_at) < 86400000000 AS live,
           CASE WHEN live THEN claimed_at ELSE appended_at END
    FROM walk w JOIN copies c ON c.event_id = w.event_id AND c.copy_no = w.copy_no + 1
)
SELECT partition_id, record_offset, coalesce(is_duplicate, false) AS is_duplicate, claimed_at
FROM topic_records LEFT JOIN walk USING (partition_id, record_offset)
