SELECT event_month, events AS events_before, CASE WHEN event_month < '2024-12' THEN 0 ELSE events END AS events_after,
       event_month < '2024-12' AS dropped
FROM {{partition_events_by_month}}
