-- The count updates that have all their fields.
SELECT * FROM count_updates WHERE event_type IS NOT NULL AND window_start IS NOT NULL AND event_count IS NOT NULL
