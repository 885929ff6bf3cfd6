SELECT start_mode, partition_id, count(*) AS records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset
FROM topic_records LEFT JOIN (FROM {{latest_commits}} WHERE consumer_group = 'raw-sink') USING (partition_id),
     (VALUES ('earliest', NULL), ('committed', 0), ('shifted', 1000)) modes(start_mode, shift)
WHERE coalesce(record_offset >= committed_offset - shift, true)
GROUP BY ALL
