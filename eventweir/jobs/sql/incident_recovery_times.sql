SELECT service, count(*) AS incidents, count(*) - count(detected) AS undetected,
       count(*) - count(restored) AS unresolved, avg(detected - started) / 1e6 AS mttd_seconds,
       avg(restored - detected) / 1e6 AS mttr_seconds, avg(next_started - started) / 1e6 AS mtbf_seconds
FROM {{outages}} GROUP BY service
