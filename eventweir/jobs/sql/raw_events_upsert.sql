WITH newest AS (FROM {{storable_records}} QUALIFY copy_no = max(copy_no) OVER (PARTITION BY event_id))
SELECT event_id, coalesce(n.event_type, s.event_type) AS event_type,
       coalesce(n.occurred_at, s.occurred_at) AS occurred_at, coalesce(n.payload, s.payload) AS payload,
       CASE WHEN s.payload IS NULL THEN 'inserted'
            WHEN n.event_type <> s.event_type OR n.occurred_at <> s.occurred_at OR n.payload <> s.payload THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM raw_events s FULL JOIN newest n USING (event_id)
