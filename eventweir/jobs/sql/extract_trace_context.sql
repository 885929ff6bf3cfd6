WITH parsed AS (
    SELECT partition_id, record_offset, [h.value FOR h IN headers IF h.name = 'traceparent'] AS sent,
           string_split(sent[1], '-') AS fields,
           CASE WHEN regexp_full_match(sent[1], '[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
                     AND fields[1] <> 'ff' AND trim(fields[2], '0') <> '' AND trim(fields[3], '0') <> ''
                THEN fields END AS parts
    FROM topic_records
)
SELECT partition_id, record_offset,
       CASE WHEN parts IS NOT NULL THEN 'valid' WHEN len(sent) > 0 THEN 'malformed' ELSE 'absent' END AS state,
       parts[1] AS version, parts[2] AS trace_id, parts[3] AS parent_id, parts[4] AS flags,
       ('0x' || parts[4])::INT % 2 = 1 AS sampled
FROM parsed
