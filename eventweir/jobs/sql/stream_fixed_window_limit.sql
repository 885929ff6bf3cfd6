WITH RECURSIVE instants AS (
    SELECT client_ip, epoch_us(started_at) AS instant, count(*) AS arrivals FROM access_logs GROUP BY ALL
), candidates AS (
    SELECT client_ip, instant,
           (sum(arrivals) OVER (client RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING))::BIGINT AS requests,
           min(instant) OVER (client RANGE BETWEEN 60000000 FOLLOWING AND UNBOUNDED FOLLOWING) AS successor
    FROM instants WINDOW client AS (PARTITION BY client_ip ORDER BY instant)
), openings(client_ip, instant) AS (
    SELECT client_ip, min(instant) FROM instants GROUP BY client_ip
    UNION ALL SELECT client_ip, successor FROM openings JOIN candidates USING (client_ip, instant)
)
SELECT client_ip, make_timestamp(instant) AS opened_at, requests, least(requests, 10) AS allowed,
       greatest(requests - 10, 0) AS rejected
FROM openings JOIN candidates USING (client_ip, instant)
