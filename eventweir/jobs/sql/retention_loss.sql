WITH unread AS (
    SELECT consumer_group, partition_id, appended_at,
           epoch_us((SELECT max(appended_at) FROM topic_records)) - epoch_us(appended_at) > 604800000000 AS expired
    FROM {{consumer_lag}} JOIN topic_records USING (partition_id)
    WHERE committed_offset IS NULL OR record_offset >= committed_offset
)
SELECT consumer_group, count(appended_at) AS unread, count(*) FILTER (expired) AS lost,
       count(DISTINCT partition_id) FILTER (expired) AS partitions_hit, min(appended_at) AS oldest_unread_at
FROM (SELECT DISTINCT consumer_group FROM offset_commits) LEFT JOIN unread USING (consumer_group)
GROUP BY ALL
