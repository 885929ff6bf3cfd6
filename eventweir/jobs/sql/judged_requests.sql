-- Each request with its event, its first error and its status.
WITH envelopes AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS content FROM {{opened_envelopes}}
), checks AS (
    SELECT request_id, rule_no,
           CASE WHEN required AND json_type(content, '$."' || field || '"') IS NULL
                THEN 'payload.' || field || ' is required'
                WHEN json_type(content, '$."' || field || '"') IS NOT NULL
                     AND strlen(coalesce(content ->> ('$."' || field || '"'), 'null')) > max_length
                THEN 'payload.' || field || ' exceeds max length ' || max_length END AS problem
    FROM envelopes JOIN {{load_event_registry}} ON name = event_type AND rule_no > 0
), checked AS (
    SELECT e.*, topic, custom_processor,
           CASE WHEN http_method <> 'POST' THEN 'method not allowed'
                WHEN body IS NULL OR strlen(body) NOT BETWEEN 1 AND 10485760 THEN 'invalid payload'
                WHEN envelope_error IS NOT NULL THEN envelope_error
                WHEN topic IS NULL THEN 'unregistered event_type'
                ELSE first_problem END AS error
    FROM envelopes e
    LEFT JOIN {{types_in_force}} ON name = event_type
    LEFT JOIN (SELECT request_id, arg_min(problem, rule_no) AS first_problem FROM checks GROUP BY 1) USING (request_id)
)
SELECT *, CASE WHEN error = 'method not allowed' THEN 405
               WHEN error = 'invalid payload' THEN 400
               WHEN error IS NOT NULL THEN 422
               WHEN row_number() OVER (PARTITION BY error, event_id ORDER BY received_at, request_id) > 1 THEN 200
               ELSE 202 END AS status
FROM checked
