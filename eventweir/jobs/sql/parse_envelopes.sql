SELECT request_id, envelope_error AS error, sound.* EXCLUDE (request_id)
FROM {{opened_envelopes}} LEFT JOIN (
    SELECT request_id, event_id, event_type, occurred_at, stated_time IS NULL AS time_defaulted,
           CASE WHEN payload_type = 'VARCHAR' THEN 'string'
                WHEN payload_type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(payload_type)
                ELSE 'number' END AS payload_kind,
           payload
    FROM {{opened_envelopes}} WHERE envelope_error IS NULL
) sound USING (request_id)
