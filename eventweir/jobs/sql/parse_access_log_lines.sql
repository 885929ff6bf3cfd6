WITH entries AS (
    SELECT file_id, line_no, CASE WHEN json_valid(line_text) THEN line_text END AS doc,
           [CASE WHEN json_type(doc, '$.' || key) = 'VARCHAR' THEN json_extract_string(doc, '$.' || key) END
            FOR key IN ['timestamp', 'trace_id', 'span_id', 'user_id', 'endpoint', 'error_code']] AS texts
    FROM log_lines WHERE kind = 'access'
)
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(texts[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(texts[1] AS TIMESTAMPTZ) END AS logged_at,
       texts[2] AS trace_id, texts[3] AS span_id, texts[4] AS user_id, texts[5] AS endpoint,
       CASE WHEN json_type(doc, '$.status_code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.status_code' AS INT) END AS status_code,
       texts[6] AS error_code
FROM entries WHERE json_type(doc) = 'OBJECT'
