SELECT event_type, window_start, event_count FROM {{stream_requests_to_tables}} WHERE event_count > 0
