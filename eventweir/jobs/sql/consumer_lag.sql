SELECT consumer_group, partition_id, end_offset, committed_offset, end_offset - committed_offset AS offset_lag,
       (sum(end_offset - committed_offset) OVER (PARTITION BY consumer_group))::BIGINT AS group_lag
FROM (SELECT DISTINCT consumer_group FROM offset_commits)
CROSS JOIN (SELECT partition_id, max(record_offset) + 1 AS end_offset FROM topic_records GROUP BY ALL)
LEFT JOIN {{latest_commits}} USING (consumer_group, partition_id)
