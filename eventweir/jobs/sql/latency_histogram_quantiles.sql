WITH buckets AS (
    SELECT tick, try_cast(replace(le, '+', '') AS DOUBLE) AS bound, sum(increase) AS reached FROM {{tick_increases}}
    WHERE metric = 'request_duration_seconds_bucket' AND regexp_full_match(le, '\+Inf|\d+(\.\d+)?') AND bound > 0
    GROUP BY ALL
), histograms AS (
    SELECT tick, [0.0] || list(bound ORDER BY bound) AS bounds, [0.0] || list(reached ORDER BY bound) AS counts
    FROM buckets GROUP BY tick
), quantiles AS (
    SELECT tick, pct, list_position([100 * c >= pct * counts[-1] FOR c IN counts], true) AS i,
           1000 * CASE WHEN i = len(bounds) THEN bounds[-2]
                       ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1]) * (pct * counts[-1] / 100 - counts[i - 1])
                                            / (counts[i] - counts[i - 1]) END AS ms
    FROM histograms, (VALUES (50), (90), (95), (99)) wanted(pct)
    WHERE len(bounds) > 2 AND isinf(bounds[-1]) AND counts[-1] > 0
)
SELECT tick, max(ms) FILTER (pct = 50) AS p50_ms, max(ms) FILTER (pct = 90) AS p90_ms,
       max(ms) FILTER (pct = 95) AS p95_ms, max(ms) FILTER (pct = 99) AS p99_ms
FROM quantiles GROUP BY tick
