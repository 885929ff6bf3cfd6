WITH spans AS {{distinct_spans}}
SELECT p.service AS caller, c.service AS callee, count(*) AS calls, count(DISTINCT c.trace_id) AS traces,
       count(*) FILTER (c.is_error) AS errors, quantile_cont(c.duration_us, 0.95) / 1000 AS p95_ms
FROM spans c JOIN spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
WHERE p.service <> c.service GROUP BY ALL
