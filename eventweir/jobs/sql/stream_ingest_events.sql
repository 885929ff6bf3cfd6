SELECT event_type, topic, count(*) FILTER (status = 202) AS published, count(*) FILTER (status = 200) AS duplicates
FROM {{judged_requests}} WHERE error IS NULL GROUP BY ALL
