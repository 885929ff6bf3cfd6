SELECT event_type, occurred_at - (occurred_at % 60000 + 60000) % 60000 AS window_start, count(*) AS event_count
FROM raw_events GROUP BY ALL
