SELECT region_name, event_type, window_start, event_count, update_id FROM {{complete_updates}}
QUALIFY row_number() OVER (PARTITION BY region_name, event_type, window_start
                           ORDER BY produced_at DESC, update_id DESC) = 1
