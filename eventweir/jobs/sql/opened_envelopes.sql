-- Each request with the fields of its envelope and the envelope's error, if any.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ingest_requests
), typed AS (
    SELECT request_id, received_at, http_method, body,
           CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN doc ->> '$.event_id' END AS event_id,
           CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN doc ->> '$.event_type' END AS event_type,
           CASE WHEN json_type(doc, '$.occurred_at') IN ('BIGINT', 'UBIGINT')
                THEN nullif(try_cast(doc ->> '$.occurred_at' AS BIGINT), 0) END AS stated_time,
           json_type(doc, '$.payload') AS payload_type,
           coalesce(doc ->> '$.payload', 'null') AS payload
    FROM parsed
)
SELECT *, coalesce(stated_time, epoch_us(received_at) // 1000) AS occurred_at,
       CASE WHEN event_id IS NULL OR event_type IS NULL OR payload_type IS NULL THEN 'invalid payload structure'
            WHEN event_id = '' THEN 'event_id is required'
            WHEN event_type = '' THEN 'event_type is required' END AS envelope_error
FROM typed
