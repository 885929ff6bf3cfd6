-- The last entry of each name in the registry.
SELECT * FROM event_types QUALIFY entry_no = max(entry_no) OVER (PARTITION BY name)
