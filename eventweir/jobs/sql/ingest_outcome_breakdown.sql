SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS share FROM (
    SELECT date_trunc('hour', utc) AS hour_start,
           CASE status_code WHEN 202 THEN 'accepted' WHEN 200 THEN 'duplicate' WHEN 400 THEN 'invalid'
                WHEN 422 THEN 'invalid' WHEN 429 THEN 'rate_limited' WHEN 503 THEN 'unavailable'
                ELSE 'other' END AS outcome,
           count(*) AS requests
    FROM {{dated_requests}} WHERE split_part(request_path, '?', 1) = '/v1/events' GROUP BY ALL
)
