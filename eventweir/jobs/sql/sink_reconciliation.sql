SELECT event_id, partition_id, record_offset,
       CASE WHEN s.payload IS NOT NULL THEN 'different' WHEN record_offset < committed_offset THEN 'missing'
            ELSE 'pending' END AS state
FROM {{storable_records}} r
LEFT JOIN raw_events s USING (event_id)
LEFT JOIN (FROM {{latest_commits}} WHERE consumer_group = 'raw-sink') USING (partition_id)
WHERE copy_no = 1
  AND (s.payload IS NULL OR r.event_type <> s.event_type OR r.occurred_at <> s.occurred_at OR r.payload <> s.payload)
