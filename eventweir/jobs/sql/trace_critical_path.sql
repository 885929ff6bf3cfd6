WITH RECURSIVE spans AS {{distinct_spans}}, descent(trace_id, span_id, end_us, chain) AS (
    (SELECT trace_id, span_id, end_us, [span_id] FROM spans WHERE parent_id IS NULL
     QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_us, span_id) = 1)
    UNION ALL
    SELECT s.trace_id, s.span_id, s.end_us, list_append(chain, s.span_id)
    FROM descent d JOIN spans s ON s.trace_id = d.trace_id AND s.parent_id = d.span_id
), steps AS (
    SELECT trace_id, unnest(chain) AS span_id, (generate_subscripts(chain, 1) - 1)::INT AS step
    FROM (FROM descent
          QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY end_us DESC, len(chain) DESC, span_id) = 1)
)
SELECT trace_id, step, span_id, service,
       coalesce(lead(start_us) OVER (PARTITION BY trace_id ORDER BY step), end_us) - start_us AS lead_us
FROM steps JOIN spans USING (trace_id, span_id)
