WITH RECURSIVE spans AS {{distinct_spans}}, descent(trace_id, span_id, state, top_span_id, depth) AS (
    SELECT s.trace_id, s.span_id, CASE WHEN s.parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END, s.span_id, 0
    FROM spans s ANTI JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
    UNION ALL
    SELECT s.trace_id, s.span_id, state, top_span_id, depth + 1
    FROM descent d JOIN spans s ON s.trace_id = d.trace_id AND s.parent_id = d.span_id
)
SELECT s.trace_id, s.span_id, s.service, s.span_name, coalesce(state, 'cyclic') AS state, top_span_id, depth,
       p.service AS parent_service, s.start_us - min(s.start_us) OVER (PARTITION BY s.trace_id) AS offset_us,
       s.duration_us
FROM spans s
LEFT JOIN descent d ON d.trace_id = s.trace_id AND d.span_id = s.span_id
LEFT JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
