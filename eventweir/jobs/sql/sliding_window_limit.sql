SELECT log_id, client_ip,
       row_number() OVER (PARTITION BY client_ip ORDER BY started_at, log_id) - count(*) OVER (
           PARTITION BY client_ip ORDER BY epoch_us(started_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 60000000 PRECEDING) AS in_window,
       in_window <= 10 AS allowed
FROM access_logs
