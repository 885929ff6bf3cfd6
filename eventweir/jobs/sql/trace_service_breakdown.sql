WITH spans AS (
    SELECT * REPLACE (coalesce(service, '') AS service) FROM {{distinct_spans}}
), turns AS (
    SELECT trace_id, service, unnest([start_us, end_us]) AS us, unnest([1, -1]) AS change
    FROM spans WHERE duration_us > 0
), stretches AS (
    SELECT trace_id, service, sum(change) OVER in_time AS running, lead(us) OVER in_time - us AS length_us FROM turns
    WINDOW in_time AS (PARTITION BY trace_id, service ORDER BY us)
), busy AS (
    SELECT trace_id, service, sum(length_us) AS covered FROM stretches WHERE running > 0 GROUP BY ALL
)
SELECT trace_id, service, count(*) AS spans, count(*) FILTER (is_error) AS errors,
       min(start_us) - min(min(start_us)) OVER (PARTITION BY trace_id) AS offset_us,
       max(end_us) - min(start_us) AS elapsed_us, coalesce(max(covered), 0)::BIGINT AS busy_us
FROM spans LEFT JOIN busy USING (trace_id, service) GROUP BY trace_id, service
