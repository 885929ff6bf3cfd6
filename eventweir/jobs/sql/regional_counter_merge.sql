SELECT event_type, window_start, count(*) AS regions, sum(highest)::BIGINT AS global_count
FROM (SELECT region_name, event_type, window_start, max(event_count) AS highest FROM {{complete_updates}} GROUP BY ALL)
GROUP BY ALL
