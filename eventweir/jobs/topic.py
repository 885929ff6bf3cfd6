"""Event topic jobs: consumer lag, retention, replay, partitioning and key skew."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventweir.jobs.storage import SINK_GROUP
from eventweir.operators import consumers, sharding
from eventweir.operators.payloads import UNREGISTERED, with_user_id
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.skew import attach
from eventweir.plans.registry import Registry
from eventweir.sources import topics
from eventweir.sources.inputs import (
    RECORD_POSITION,
    Inputs,
    read_for_parsing,
    read_table,
)
from eventweir.sources.scratch import (
    materialize,
    new_scratch_path,
    resolve_output_path,
    scratch_scope,
)
from eventweir.sources.shards import gather_type_counts, write_shards
from eventweir.sources.table import load, save
from eventweir.streaming import monitors, sinks
from eventweir.streaming.runner import replay, replay_to_sink


def _read_records(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "topic_records")


def _read_user_records(spark: SparkSession, data: Inputs) -> DataFrame:
    return with_user_id(read_for_parsing(spark, data, "topic_records"))


def _read_commits(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "offset_commits")


def consumer_lag(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report the current lag per consumer group and partition."""
    return consumers.current_lag(_read_records(spark, data), _read_commits(spark, data))


def consumer_lag_history(spark: SparkSession, data: Inputs) -> DataFrame:
    """Reconstruct the lag at each offset commit to show when a consumer fell behind."""
    return consumers.lag_history(_read_records(spark, data), _read_commits(spark, data))


def retention_loss(
    spark: SparkSession, data: Inputs, retention_hours: int = consumers.RETENTION_HOURS
) -> DataFrame:
    """Count the records that would expire under the retention period before each consumer group reads them."""
    return consumers.unread_and_expired(
        _read_records(spark, data), _read_commits(spark, data), retention_hours
    )


def topic_capacity_plan(spark: SparkSession, data: Inputs) -> DataFrame:
    """Measure daily peak load and retained volume for sizing brokers and partitions."""
    return consumers.daily_capacity(_read_records(spark, data))


def compact_topic(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of the topic with the latest record per key, and return the retained records."""
    compacted = save(
        consumers.compact_records(_read_records(spark, data)),
        f"{resolve_output_path(spark, output)}/compacted",
    )
    return compacted.select(
        "event_id", "partition_id", "record_offset", "event_type", "occurred_at"
    )


def republish_stored_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    sink: str | None = None,
    schema_id: int = topics.EVENT_LAYOUT.schema_id,
) -> DataFrame:
    """Republish each stored event to the topic for its type, so that consumers can reprocess history.

    `sink` is `kafka://SERVERS` or a log directory, by default under `output`. Events of
    unregistered types are quarantined. Returns the key, size and checksum of each message.
    """
    registry = Registry.load(spark, data)
    output_path = resolve_output_path(spark, output)
    routed = registry.describe(read_table(spark, data, "raw_events")).drop(
        "rules", "processor"
    )
    unregistered = routed.where("topic IS NULL").selectExpr(
        "* EXCEPT (topic)", f"'{UNREGISTERED}' AS error"
    )
    save(unregistered, f"{output_path}/quarantine")
    messages = topics.encode(
        routed.where("topic IS NOT NULL"),
        topics.EVENT_LAYOUT._replace(schema_id=schema_id),
    )
    published = topics.TopicSink(spark, sink or f"{output_path}/topics").publish(
        messages
    )
    summary_cols = (
        "lower(hex(key)) AS key_hex",
        "bigint(octet_length(value)) AS value_bytes",
        "md5(value) AS value_md5",
    )
    return published.selectExpr("string(key) AS event_id", "topic", *summary_cols)


def lost_after_accept(
    spark: SparkSession, data: Inputs, deadline_seconds: int = 30
) -> DataFrame:
    """Find accepted requests whose event reached the topic late or not at all."""
    logs = read_table(spark, data, "access_logs")
    return consumers.undelivered_requests(
        logs, _read_records(spark, data), deadline_seconds
    )


def stream_replay_from_offsets(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    consumer_group: str = SINK_GROUP,
    shift: int = 1000,
) -> DataFrame:
    """Replay the topic from the earliest offsets, a group's committed offsets, and those offsets rewound by `shift`."""
    output_path = resolve_output_path(spark, output)
    committed_offsets = consumers.committed_offsets(
        _read_commits(spark, data), consumer_group
    )
    start_modes = {
        "earliest": {},
        "committed": {"committed": committed_offsets},
        "shifted": {"committed": committed_offsets, "shift": shift},
    }
    replay_jobs = (
        partial(
            sinks.redeliver,
            sink=f"{output_path}/{mode}/records",
            state=f"{output_path}/{mode}/state",
            **options,
        )
        for mode, options in start_modes.items()
    )
    replay(
        _read_records(spark, data),
        "unix_micros(appended_at)",
        f"{output_path}/feed",
        *replay_jobs,
    )
    records_by_mode = {
        mode: load(spark, f"{output_path}/{mode}/records") for mode in start_modes
    }
    return summarize(
        union_by_name(
            records.selectExpr("*", f"'{mode}' AS start_mode")
            for mode, records in records_by_mode.items()
        ),
        ["start_mode", "partition_id"],
        "count(*) AS records",
        "min(record_offset) AS first_offset",
        "max(record_offset) AS last_offset",
    )


def partition_key_balance(
    spark: SparkSession, data: Inputs, partitions: int = sharding.PARTITIONS
) -> DataFrame:
    """Compare partition skew when the topic is keyed by event id versus event type."""
    return sharding.compare_partition_balance(_read_records(spark, data), partitions)


def shard_assignment(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    shards: int = sharding.SHARDS,
) -> DataFrame:
    """Write records partitioned by their user's shard on the hash ring, and return each user's shard assignment."""
    sharded = sharding.with_shard(_read_user_records(spark, data), shards)
    stored = save(
        sharded, f"{resolve_output_path(spark, output)}/shards", partition_by="shard"
    )
    return summarize(stored, ["user_id", "token", "shard"], "count(*) AS records")


def reshard_movement(
    spark: SparkSession, data: Inputs, shards: int = sharding.SHARDS, added: int = 1
) -> DataFrame:
    """Count the users and records that move off each shard when shards are added to the hash ring."""
    return sharding.resharding_impact(
        _read_user_records(spark, data), shards, shards + added
    )


def split_hot_keys(
    spark: SparkSession, data: Inputs, output: str | None = None, factor: float = 5
) -> DataFrame:
    """Detect hot users, whose load is far above the mean, and write their records evenly across sub-shards."""
    output_path = resolve_output_path(spark, output)
    with scratch_scope(spark):
        user_records = materialize(
            _read_user_records(spark, data).select(*RECORD_POSITION, "user_id")
        )
        hot_users = save(
            sharding.hot_users(user_records, factor), f"{output_path}/hot_users"
        )
        assignments = materialize(
            sharding.with_sub_shard(
                attach(user_records, hot_users, ["user_id"], "left_semi")
            )
        )
        hot_records = _read_records(spark, data).join(
            assignments, list(RECORD_POSITION)
        )
        stored = save(
            hot_records, f"{output_path}/hot_records", partition_by="sub_shard"
        )
    return sharding.sub_shard_loads(hot_users, stored)


def scatter_gather_counts(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    stores: Mapping[int | str, str] | None = None,
) -> DataFrame:
    """Count events per type across all available shards, and log the shards that fail.

    `stores` maps shard numbers to paths. If omitted, the event table is first written to eight shards.
    """
    output_path = resolve_output_path(spark, output)
    stores = stores or write_shards(
        read_table(spark, data, "raw_events"), new_scratch_path(spark, "stores")
    )
    return gather_type_counts(
        spark,
        {int(shard): path for shard, path in stores.items()},
        f"{output_path}/failures",
    )


def top_users_by_volume(
    spark: SparkSession, data: Inputs, places: int = 20
) -> DataFrame:
    """Rank users by total payload bytes and return the top `places`."""
    return sharding.top_users_by_bytes(_read_user_records(spark, data), places)


def stream_heavy_users(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the topic through a fixed-size heavy-hitters sketch and return the users with over 1% of the records."""
    records = _read_records(spark, data).select("appended_at", "payload")
    return load(
        spark,
        replay_to_sink(
            records, "unix_micros(appended_at)", output, monitors.hot_user_watch
        ),
    )
