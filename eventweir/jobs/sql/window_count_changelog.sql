SELECT partition_id, record_offset, event_type, window_start,
       row_number() OVER (PARTITION BY event_type, window_start ORDER BY arrival) AS running_count
FROM {{clocked_events}} WHERE NOT late
