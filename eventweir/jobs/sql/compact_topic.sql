SELECT event_id, partition_id, record_offset, event_type, occurred_at FROM topic_records WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at DESC, partition_id DESC, record_offset DESC) = 1
