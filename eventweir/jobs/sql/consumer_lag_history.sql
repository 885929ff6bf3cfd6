WITH ends AS (
    SELECT DISTINCT partition_id, appended_at,
           max(record_offset) OVER (PARTITION BY partition_id ORDER BY appended_at) + 1 AS end_offset
    FROM topic_records
)
SELECT commit_id, consumer_group, c.partition_id, end_offset, end_offset - committed_offset AS offset_lag,
       offset_lag - lag(end_offset - committed_offset) OVER (
           PARTITION BY consumer_group, c.partition_id ORDER BY committed_at, commit_id) AS lag_change
FROM offset_commits c ASOF LEFT JOIN ends e ON e.partition_id = c.partition_id AND committed_at >= appended_at
