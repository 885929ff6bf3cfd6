"""Key distribution across partitions and shards, and hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc

from eventweir.functions.hashing import ring_shard, token
from eventweir.operators.payloads import with_user_id
from eventweir.operators.relational import (
    union_by_name,
    summarize,
    with_scalar_subquery,
)
from eventweir.operators.scans import scan_preceding, total
from eventweir.sources.inputs import RECORD_ORDER

# Number of topic partitions, shards on the hash ring, and sub-shards per hot user.
PARTITIONS = 12
SHARDS = 12
SUB_SHARDS = 8


def compare_partition_balance(
    records: DataFrame, num_partitions: int = PARTITIONS
) -> DataFrame:
    """Compute the load on each partition for two candidate partition keys: event id and event type."""
    keyed = records.selectExpr(
        "stack(2, 'event_id', coalesce(event_id, ''), 'event_type', coalesce(event_type, '')) AS (key_field, key)",
        "coalesce(octet_length(payload), 0) AS size",
    )
    key_stats = summarize(
        keyed, ["key_field", "key"], "count(*) AS copies", "sum(size) AS size"
    )
    empty_partitions = records.sparkSession.range(0, num_partitions, 1, 1).selectExpr(
        "explode(array('event_id', 'event_type')) AS key_field",
        "int(id) AS slot",
        "0L AS copies",
        "0L AS size",
    )
    partition_stats = summarize(
        union_by_name(
            [
                key_stats.selectExpr(
                    "*", f"int({token('key')} % {num_partitions}) AS slot"
                ),
                empty_partitions,
            ]
        ),
        ["key_field", "slot"],
        "sum(copies) AS records",
        "count(key) AS distinct_keys",
        "sum(size) AS payload_bytes",
    )
    return partition_stats.selectExpr(
        "*",
        "try_divide(records, avg(records) OVER (PARTITION BY key_field)) AS load_ratio",
    )


def with_shard(users: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add the `token` of each row's `user_id` and its `shard` on a hash ring of shards 0 to `num_shards` - 1."""
    with_token = users.selectExpr("*", f"{token('user_id')} AS token")
    return with_token.selectExpr(
        "*", f"{ring_shard('token', range(num_shards))} AS shard"
    )


def resharding_impact(
    user_records: DataFrame, num_shards: int = SHARDS, new_num_shards: int = SHARDS + 1
) -> DataFrame:
    """Count the users and records per current shard that would move on resharding to `new_num_shards`."""
    users = with_shard(
        summarize(user_records, ["user_id"], "count(*) AS sent"), num_shards
    )
    return summarize(
        users.selectExpr(
            "*", f"{ring_shard('token', range(new_num_shards))} != shard AS moves"
        ),
        ["shard"],
        "count(*) AS users",
        "sum(sent) AS records",
        "count_if(moves) AS moved_users",
        "sum(IF(moves, sent, 0)) AS moved_records",
    )


def hot_users(user_records: DataFrame, skew_factor: float = 5) -> DataFrame:
    """Return the users with more than `skew_factor` times the mean record count."""
    user_counts = summarize(user_records, ["user_id"], "count(*) AS user_records")
    with_totals = with_scalar_subquery(
        user_counts,
        user_counts,
        "struct(count(*) AS users, sum(user_records) AS records)",
        "overall",
    )
    hot_user_counts = with_totals.where(
        f"1BD * user_records * overall.users > {skew_factor}BD * overall.records"
    )
    return hot_user_counts.selectExpr(
        "user_id",
        "user_records",
        "user_records / (overall.records / overall.users) AS load_ratio",
    )


def with_sub_shard(
    user_records: DataFrame, num_sub_shards: int = SUB_SHARDS
) -> DataFrame:
    """Assign each user's records to sub-shards round-robin, so sub-shard sizes differ by at most one."""
    numbered = scan_preceding(user_records, ["user_id"], RECORD_ORDER, dealt=total("1"))
    return numbered.selectExpr(
        *user_records.columns, f"int(dealt % {num_sub_shards}) AS sub_shard"
    )


def sub_shard_loads(
    hot_user_counts: DataFrame,
    sharded_records: DataFrame,
    num_sub_shards: int = SUB_SHARDS,
) -> DataFrame:
    """Count the records in each sub-shard of each hot user, including empty sub-shards."""
    keys = ["user_id", "sub_shard"]
    all_sub_shards = hot_user_counts.selectExpr(
        "*", f"explode(sequence(0, {num_sub_shards - 1})) AS sub_shard"
    )
    sub_shard_counts = all_sub_shards.join(
        summarize(sharded_records, keys, "count(*) AS placed"), keys, "left"
    )
    return sub_shard_counts.selectExpr(
        *keys, "user_records", "load_ratio", "coalesce(placed, 0) AS sub_records"
    )


def top_users_by_bytes(user_records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` users by total payload bytes, ranked from 1."""
    volumes = summarize(
        user_records,
        ["user_id"],
        "count(*) AS records",
        "sum(octet_length(payload)) AS total_bytes",
    )
    top_users = volumes.orderBy(desc("total_bytes"), "user_id").limit(top_n)
    return top_users.selectExpr(
        "user_id",
        "row_number() OVER (ORDER BY total_bytes DESC, user_id) AS place",
        "records",
        "total_bytes",
        "total_bytes / records AS mean_bytes",
    )


def merge_user_counters(
    counters: DataFrame | None, records: DataFrame, capacity: int
) -> DataFrame:
    """Merge records into a Misra-Gries summary of at most `capacity` + 2 rows.

    Rows are (`user_id`, `counted`, `undercount`). A user's true count lies between `counted` and
    `counted` + `undercount`, where `undercount` is at most total / (`capacity` + 1). The row with a null
    `user_id` holds the exact total. Merging follows Agarwal et al., "Mergeable Summaries" (2012).
    """
    increments = with_user_id(records).selectExpr(
        "explode(array(user_id, NULL)) AS user_id", "1L AS counted", "0L AS undercount"
    )
    merged = summarize(
        union_by_name([counters, increments]),
        ["user_id"],
        "sum(counted) AS counted",
        "max(undercount) AS undercount",
    )
    top_counters = merged.orderBy(desc("counted"), asc_nulls_first("user_id")).limit(
        capacity + 2
    )
    with_decrement = top_counters.selectExpr(
        "*", f"IF(count(*) OVER () > {capacity + 1}, min(counted) OVER (), 0) AS cut"
    )
    return with_decrement.selectExpr(
        "user_id",
        "IF(user_id IS NULL, counted, counted - cut) AS counted",
        "max(undercount) OVER () + cut AS undercount",
    )


def frequent_users(counters: DataFrame, min_share: float) -> DataFrame:
    """Return the users in a summary who may exceed `min_share` of all records, with no false negatives."""
    with_total = with_scalar_subquery(
        counters, counters, "max(counted)", "total_records"
    )
    heavy_hitters = with_total.where(
        f"user_id IS NOT NULL AND counted + undercount > {min_share}BD * total_records"
    )
    return heavy_hitters.selectExpr(
        "user_id", "counted + undercount AS estimated_records", "total_records"
    )
