SELECT partition_id, record_offset, event_type, window_start, stream_time,
       stream_time - window_start - 60000 AS late_by_ms
FROM {{clocked_events}} WHERE late
