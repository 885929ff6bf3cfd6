WITH hot AS (
    SELECT user_id, count(*) AS user_records, count(*) / avg(count(*)) OVER () AS load_ratio
    FROM {{user_records}} GROUP BY user_id
    QUALIFY count(*) * count(*) OVER () > 5 * sum(count(*)) OVER ()
)
SELECT user_id, sub_shard::INT AS sub_shard, user_records, load_ratio,
       (user_records + 7 - sub_shard) // 8 AS sub_records
FROM hot, range(8) sub_shards(sub_shard)
