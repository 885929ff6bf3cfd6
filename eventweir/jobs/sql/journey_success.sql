WITH journeys AS (
    SELECT min(start_us) FILTER (span_name = 'ingest') AS began,
           count(DISTINCT span_name) = 8 AND count(*) FILTER (is_error) = 0 AND max(end_us) - began <= 1500000 AS good
    FROM {{distinct_spans}}
    WHERE span_name IN ('ingest', 'parse', 'lookup', 'validate', 'enrich', 'dedup', 'produce', 'store')
    GROUP BY trace_id
)
SELECT make_timestamp(began)::DATE AS day, count(*) AS journeys, count(*) FILTER (good) AS successes,
       successes / count(*) AS success_ratio, 1000 * successes >= 995 * count(*) AS meets_slo
FROM journeys WHERE began IS NOT NULL GROUP BY 1
