WITH spans AS {{distinct_spans}}
SELECT s.trace_id, count(*) AS span_count, count(DISTINCT s.service) AS service_count, min(s.start_us) AS start_us,
       max(s.end_us) - min(s.start_us) AS duration_us, coalesce(bool_or(s.is_error), false) AS has_error,
       count(*) - count(s.parent_id) AS root_count, count(s.parent_id) - count(p.span_id) AS orphan_count
FROM spans s LEFT JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
GROUP BY s.trace_id
