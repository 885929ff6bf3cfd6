WITH members AS (
    SELECT event_type, appended_at, CASE WHEN json_valid(payload) THEN payload END AS content,
           unnest(list_distinct(json_keys(content))) AS field
    FROM topic_records WHERE event_type IS NOT NULL
), kinds AS (
    SELECT *, json_type(content, '$."' || field || '"') AS kind FROM members
)
SELECT event_type, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_kind,
       count(*) AS records, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       EXISTS (FROM {{load_event_registry}} r WHERE r.name = event_type AND r.field = kinds.field) AS declared
FROM kinds GROUP BY 1, 2, 3
