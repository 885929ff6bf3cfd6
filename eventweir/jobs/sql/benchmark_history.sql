WITH lines AS (
    SELECT file_id, line_no, regexp_extract(line_text, '^ *(\w+)\.+:', 1) AS name,
           regexp_extract_all(regexp_extract(line_text, ':(.*)', 1), '[^ ]+') AS tokens
    FROM log_lines WHERE kind = 'summary'
), reports AS (
    SELECT file_id, arg_max(tokens, line_no) FILTER (name = 'http_reqs') AS counts,
           arg_max(tokens, line_no) FILTER (name = 'http_req_failed') AS failures,
           arg_max(tokens, line_no) FILTER (name = 'http_req_duration') AS durations
    FROM lines GROUP BY file_id
), statistics AS (
    SELECT file_id, prefix, [t FOR t IN durations IF starts_with(t, prefix)][1][len(prefix) + 1:] AS printed
    FROM reports, unnest(['avg=', 'min=', 'med=', 'p(90)=', 'p(95)=', 'p(99)=', 'max=']) prefixes(prefix)
), parts AS (
    SELECT file_id, prefix, unnest(regexp_extract_all(printed, '[\d.]+'))::DECIMAL(24, 9) AS amount,
           unnest(regexp_extract_all(printed, '[^\d.]+')) AS unit
    FROM statistics WHERE regexp_full_match(printed, '(\d+(\.\d+)?(µs|ms|s|m|h))+')
), timings AS (
    SELECT file_id, map(list(prefix), list(total)) AS ms FROM (
        SELECT file_id, prefix,
               sum(amount * MAP {'µs': 0.001, 'ms': 1, 's': 1000, 'm': 60000, 'h': 3600000}[unit])::DOUBLE AS total
        FROM parts GROUP BY ALL)
    GROUP BY file_id
)
SELECT file_id, try_cast(regexp_extract(counts[1], '^\d+$') AS BIGINT) AS requests,
       try_cast(regexp_extract(counts[2], '^(\d+(\.\d+)?)/s$', 1) AS DOUBLE) AS requests_per_second,
       try_cast(regexp_extract(failures[1], '^(\d+(\.\d+)?)%$', 1) AS DOUBLE) AS failed_pct,
       ms['avg='] AS avg_ms, ms['min='] AS min_ms, ms['med='] AS med_ms, ms['p(90)='] AS p90_ms,
       ms['p(95)='] AS p95_ms, ms['p(99)='] AS p99_ms, ms['max='] AS max_ms,
       CASE WHEN med_ms + p95_ms + p99_ms IS NOT NULL THEN p95_ms BETWEEN med_ms AND p99_ms END AS plausible
FROM reports LEFT JOIN timings USING (file_id)
