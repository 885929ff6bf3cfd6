SELECT trace_id, span_id,
       CASE WHEN bool_or(is_error) OVER trace THEN 'error'
            WHEN max(end_us) OVER trace - min(start_us) OVER trace > 1500000 THEN 'slow'
            WHEN 20 * ('0x' || md5(trace_id)[:8])::BIGINT < 4294967296 THEN 'baseline' END AS reason
FROM {{distinct_spans}} WINDOW trace AS (PARTITION BY trace_id) QUALIFY reason IS NOT NULL
