-- Each user's shard on a ring of 12 shards and on one of 13.
WITH points AS (
    SELECT shard, ('0x' || md5(shard || ':' || point)[:8])::BIGINT AS position
    FROM range(13) shards(shard), range(64) numbers(point)
), users AS (
    SELECT user_id, ('0x' || md5(user_id)[:8])::BIGINT AS token, count(*) AS records FROM {{user_records}} GROUP BY ALL
), distances AS (
    SELECT *, (position - token + 4294967296) % 4294967296 AS distance FROM users, points
)
SELECT user_id, token, records, (arg_min(shard, distance) FILTER (shard < 12))::INT AS old_shard,
       arg_min(shard, distance) AS new_shard
FROM distances GROUP BY ALL
