-- Topic records with defaults for null fields, numbered in order of arrival.
SELECT partition_id, record_offset, appended_at,
       row_number() OVER (ORDER BY appended_at, partition_id, record_offset) AS arrival,
       coalesce(event_id, '') AS event_id, coalesce(event_type, '') AS event_type,
       coalesce(occurred_at, 0) AS occurred_at, coalesce(payload, '') AS payload
FROM topic_records
