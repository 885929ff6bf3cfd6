SELECT tick, max(total) FILTER (metric = 'open_connections') AS open_connections,
       max(total) FILTER (metric = 'server_up') AS healthy_servers
FROM {{tick_totals}} WHERE metric IN ('open_connections', 'server_up') GROUP BY tick
