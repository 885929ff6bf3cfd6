SELECT partition_id, record_offset, appended_at, event_id,
       CASE WHEN event_id IS NULL THEN 'missing event_id' WHEN event_type IS NULL THEN 'missing event_type'
            WHEN occurred_at IS NULL THEN 'missing occurred_at' WHEN payload IS NULL THEN 'missing payload'
            WHEN length(event_id) > 255 THEN 'event_id too long'
            WHEN length(event_type) > 255 THEN 'event_type too long' END AS reason
FROM topic_records WHERE reason IS NOT NULL
