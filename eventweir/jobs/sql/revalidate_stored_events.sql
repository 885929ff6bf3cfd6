WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS content FROM raw_events
), checks AS (
    SELECT event_id, coalesce(rule_no, 0) AS rule_no, event_type,
           CASE WHEN name IS NULL THEN 'unregistered event_type'
                WHEN required AND json_type(content, '$."' || field || '"') IS NULL
                THEN 'payload.' || field || ' is required'
                WHEN json_type(content, '$."' || field || '"') IS NOT NULL
                     AND strlen(coalesce(content ->> ('$."' || field || '"'), 'null')) > max_length
                THEN 'payload.' || field || ' exceeds max length ' || max_length END AS error
    FROM events LEFT JOIN {{load_event_registry}} ON name = event_type
)
SELECT *, rule_no = min(rule_no) OVER (PARTITION BY event_id) AS is_first FROM checks WHERE error IS NOT NULL
