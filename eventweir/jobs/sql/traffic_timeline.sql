WITH sums AS (
    SELECT tick, sum(increase) FILTER (metric = 'entrypoint_requests_total') AS requests,
           sum(increase) FILTER (metric = 'entrypoint_requests_total' AND code LIKE '2__') AS successes,
           sum(increase) FILTER (metric = 'request_bytes_total') AS bytes_in,
           sum(increase) FILTER (metric = 'response_bytes_total') AS bytes_out
    FROM {{tick_increases}} GROUP BY tick
)
SELECT tick, requests / 30 AS requests_per_second, 100 * coalesce(successes, 0) / nullif(requests, 0) AS success_pct,
       bytes_in / 30 AS bytes_in_per_second, bytes_out / 30 AS bytes_out_per_second,
       bytes_in / nullif(requests, 0) AS mean_payload_bytes
FROM sums WHERE coalesce(requests, bytes_in, bytes_out) IS NOT NULL
