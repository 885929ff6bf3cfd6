-- The records that the event table can take, numbered per id in order of arrival.
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_id, record_offset) AS copy_no
FROM topic_records
WHERE length(event_id) <= 255 AND length(event_type) <= 255 AND occurred_at IS NOT NULL AND payload IS NOT NULL
