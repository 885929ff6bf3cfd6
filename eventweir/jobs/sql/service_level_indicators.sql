WITH months AS (
    SELECT service, date_trunc('month', day)::DATE AS month_start, count(*) AS valid, count(*) FILTER (is_bad) AS bad,
           count(*) FILTER (NOT is_bad AND duration_us < 200000) AS fast
    FROM {{valid_requests}} GROUP BY ALL
)
SELECT service, month_start, valid AS valid_requests,
       (valid - bad) / valid AS availability, fast / valid AS latency_sli,
       list_max([n FOR n IN range(6) IF bad * 10 ^ n <= valid])::INT AS nines,
       43830 / 10 ^ nines AS allowed_downtime_minutes, 1000 * bad <= valid AS meets_slo,
       200 * bad <= valid AS meets_sla, 100 * fast >= 99 * valid AS meets_latency_slo
FROM months
