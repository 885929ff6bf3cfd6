SELECT service, stage_pct, count(DISTINCT client_ip) FILTER (is_new) AS new_clients,
       count(*) FILTER (is_new) AS new_requests, count(*) FILTER (is_new) / count(*) AS request_share
FROM (SELECT *, 100 * ('0x' || md5(client_ip)[:8])::BIGINT < stage_pct * 4294967296 AS is_new
      FROM access_logs, (VALUES (5), (10), (25), (50), (100)) stages(stage_pct) WHERE service IS NOT NULL)
GROUP BY ALL
