WITH first_pass AS {{judged_requests}}, waiting AS (
    SELECT *, event_type IN (SELECT name FROM event_owners WHERE name <> '') AS known
    FROM first_pass WHERE error = 'unregistered event_type'
)
SELECT request_id, event_id, event_type,
       CASE WHEN NOT known THEN 'unregistered'
            WHEN event_id IN (SELECT event_id FROM first_pass WHERE status = 202)
                 OR row_number() OVER (PARTITION BY known, event_id ORDER BY received_at, request_id) > 1
            THEN 'duplicate' ELSE 'published' END AS outcome
FROM waiting
