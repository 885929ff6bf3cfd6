"""Keyed streaming state, backed by Spark's RocksDB state store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.clock import DAY_SECONDS
from eventweir.operators.firsts import drop_later_duplicates
from eventweir.operators.processors import run_on_stream
from eventweir.operators.relational import union_by_name, summarize
from eventweir.sources.files import Folder
from eventweir.sources.scratch import materialize
from eventweir.sources.table import BatchId, Table
from eventweir.streaming.runner import foreach_batch, read_parquet_stream

STATE_TTL_SECONDS = DAY_SECONDS
EXPECTED_KEYS = 100_000_000

_KEYS_PER_BUCKET = 256
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default the session's new streams to the RocksDB state store, without overriding explicit settings."""
    for name, value in _ROCKSDB_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def create_stateful_runner(
    spark: SparkSession, state: str, ttl_seconds: float | None, expected_keys: int
) -> Callable:
    """Return a function that runs stateful processors on the stream whose state directory is `state`.

    `expected_keys` is the approximate number of keys in state at once and determines the bucket count.
    It never affects results, and the value from the stream's first start is reused on restarts.
    """
    configure_rocksdb_state_store(spark)
    num_buckets = Folder(spark, state).settled(
        "buckets", lambda: str(expected_keys // _KEYS_PER_BUCKET + 1)
    )
    return partial(run_on_stream, buckets=int(num_buckets), ttl_seconds=ttl_seconds)


def foreach_batch_with_side_inputs(
    df: DataFrame,
    side_inputs: Sequence[DataFrame],
    state: str,
    handler: Callable[..., object],
    output_mode: str = "update",
    split_by: str | None = None,
) -> DataStreamWriter:
    """Call `handler(batch_df, *side_inputs, batch_id)` on every micro-batch.

    Side inputs are additional streams derived from the same source. They let a stateful operator work
    on a narrow projection while the full rows bypass it. Each row of `batch_df` gets a unique `_row`
    id to distinguish exact duplicates. For `split_by`, see `materialize`.
    """
    side_columns = [f"_note_{n}" for n in range(len(side_inputs))]
    packed = (
        side_input.selectExpr(f"struct(*) AS {name}")
        for side_input, name in zip(side_inputs, side_columns)
    )

    def split_batch(combined_df: DataFrame, batch_id: BatchId) -> None:
        materialized = materialize(
            combined_df.selectExpr("*", "monotonically_increasing_id() AS _row"),
            split_by,
        )
        unpacked = (
            materialized.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in side_columns
        )
        handler(
            materialized.where("_is_row").drop("_is_row", *side_columns),
            *unpacked,
            batch_id,
        )

    return foreach_batch(
        union_by_name([df.selectExpr("*", "true AS _is_row"), *packed]),
        state,
        split_batch,
    ).outputMode(output_mode)


def count_id_occurrences(
    events: DataFrame, table: Table, snapshot_path: str, marked_by: Table | None = None
) -> DataFrame:
    """Return a side input that counts each event id's occurrences (`claims`) across the stream and `table`.

    `is_marked` is true for ids in the `marked_by` table. An id is only emitted if it occurs more than
    once, or occurs once and is marked. On first start, both tables' ids are copied to `snapshot_path`
    to bootstrap the state. From then on, this stream must be the only writer to those tables.
    """

    def select_ids(df: DataFrame, is_mark: bool) -> DataFrame:
        return df.selectExpr("event_id", f"{is_mark} AS is_mark")

    spark = events.sparkSession
    snapshot_dir = Folder(events.sparkSession, snapshot_path)
    incoming_ids = select_ids(events, False)
    configure_rocksdb_state_store(spark)
    if not snapshot_dir.has("ids"):
        staging_dir = f"draft-{uuid4().hex}"
        snapshot_dir.make(staging_dir)
        for seed_table, is_mark in [(table, False), (marked_by, True)]:
            if seed_table and seed_table.exists():
                select_ids(seed_table.read(), is_mark).write.mode("append").parquet(
                    f"{snapshot_dir.path}/{staging_dir}"
                )
        snapshot_dir.move(staging_dir, "ids")
    all_ids = incoming_ids.union(
        read_parquet_stream(spark, f"{snapshot_dir.path}/ids", incoming_ids.schema)
    )
    id_counts = summarize(
        all_ids,
        ["event_id"],
        "count_if(NOT is_mark) AS claims",
        "bool_or(is_mark) AS is_marked",
    )
    return id_counts.where("claims > 1 OR (claims = 1 AND is_marked)")


def deduplicate_events(
    events: DataFrame, id_counts: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the micro-batch's first event for each previously unseen id, using counts from `count_id_occurrences`."""
    return drop_later_duplicates(
        events, "event_id", [*order, "_row"], counted=id_counts
    )
