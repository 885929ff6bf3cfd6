WITH latencies AS (
    SELECT trace_id, span_name AS stage, began, (min(end_us) - began) / 1000 AS ms
    FROM {{distinct_spans}}
    JOIN (SELECT trace_id, min(start_us) AS began FROM trace_spans WHERE span_name = 'ingest' GROUP BY 1)
         USING (trace_id)
    WHERE span_name IN ('aggregate', 'store') AND is_error IS NOT TRUE GROUP BY 1, 2, 3
)
SELECT make_timestamp(began)::DATE AS day, stage, count(*) AS traces, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM latencies GROUP BY ALL
