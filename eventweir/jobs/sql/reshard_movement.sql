SELECT old_shard AS shard, count(*) AS users, sum(records)::BIGINT AS records,
       count(*) FILTER (new_shard <> old_shard) AS moved_users,
       sum(CASE WHEN new_shard <> old_shard THEN records ELSE 0 END)::BIGINT AS moved_records
FROM {{ring_placements}} GROUP BY ALL
