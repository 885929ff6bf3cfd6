SELECT partition_id, record_offset, event_id, event_type, occurred_at FROM {{surviving_events}} WHERE scope = 'all'
