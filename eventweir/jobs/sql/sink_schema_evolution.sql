SELECT event_id, event_type, occurred_at, NULL AS source_dc, NULL AS source_region FROM raw_events
UNION ALL
SELECT event_id, event_type, occurred_at, CASE WHEN schema_version IN (2, 3) THEN source_dc END,
       CASE WHEN schema_version >= 3 THEN source_region END
FROM {{storable_records}} ANTI JOIN raw_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY coalesce(schema_version, 1), copy_no) = 1
