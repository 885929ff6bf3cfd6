WITH keyed AS (
    SELECT *, ('0x' || md5(key)[:8])::BIGINT % 12 AS slot FROM (
        SELECT 'event_id' AS key_field, coalesce(event_id, '') AS key, payload FROM topic_records
        UNION ALL SELECT 'event_type', coalesce(event_type, ''), payload FROM topic_records)
)
SELECT key_field, slot::INT AS slot, count(key) AS records, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       12 * count(key) / (SELECT nullif(count(*), 0) FROM topic_records) AS load_ratio
FROM (VALUES ('event_id'), ('event_type')) fields(key_field) CROSS JOIN range(12) slots(slot)
LEFT JOIN keyed USING (key_field, slot)
GROUP BY key_field, slot
