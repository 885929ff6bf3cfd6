SELECT user_id, token, old_shard AS shard, records FROM {{ring_placements}}
