SELECT event_id, event_type, occurred_at, payload, false AS inserted FROM raw_events
UNION ALL
SELECT event_id, event_type, occurred_at, payload, true
FROM {{storable_records}} ANTI JOIN raw_events USING (event_id) WHERE copy_no = 1
