SELECT partition_id, record_offset, event_id, CASE WHEN s.payload IS NULL THEN 'repeated' ELSE 'stored' END AS reason
FROM {{storable_records}} LEFT JOIN raw_events s USING (event_id)
WHERE s.payload IS NOT NULL OR copy_no > 1
