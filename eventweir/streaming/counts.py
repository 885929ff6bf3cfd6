"""Streaming deduplication and windowed counts of topic records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.clock import MAX_TIMESTAMP_MS, MINUTE_MS
from eventweir.operators.relational import last_per_key, summarize
from eventweir.operators.windows import as_events, count_incrementally, count_all
from eventweir.plans.processors import dedup
from eventweir.plans.topology import (
    DEDUPLICATED_COUNTS,
    DEFAULT_GROUP,
    StepRegistry,
    Topology,
)
from eventweir.sources import topics
from eventweir.sources.daily_table import DailyTable
from eventweir.sources.inputs import RECORD_ORDER, RECORD_POSITION
from eventweir.sources.scratch import materialize
from eventweir.sources.table import BatchId, Table
from eventweir.streaming.runner import foreach_batch
from eventweir.streaming.state import (
    EXPECTED_KEYS,
    STATE_TTL_SECONDS,
    foreach_batch_with_side_inputs,
    configure_rocksdb_state_store,
    create_stateful_runner,
)


def count_table(
    spark: SparkSession, path: str, group_column: str = DEFAULT_GROUP
) -> DailyTable:
    """Return the count table at `path`, keyed by `group_column` and `window_start`."""
    return DailyTable(spark, path, [group_column, "window_start"], "window_start")


class OpenWindows:
    """Tracks each group's latest window and count. With no grace period, older windows are closed and need no state.

    The state is a table with one row per group, overwritten by each micro-batch. Keyed state would
    shuffle all of a group's events to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        group_column: str = DEFAULT_GROUP,
        window_ms: int = MINUTE_MS,
    ):
        self._group = group_column
        self._window_ms = window_ms
        self._table = Table(spark, f"{state}/open_windows")

    def advance(
        self,
        events: DataFrame,
        order: Sequence[str],
        batch_id: BatchId,
        emit: Callable[[DataFrame], object],
    ) -> None:
        """Count one micro-batch and pass the windows from `count_incrementally` to `emit`.

        The open windows are committed last, so a retried batch starts from the same state.
        """
        if not self._table.contains(batch_id):
            open_windows = self._table.read_if_present()
            changes = materialize(
                count_incrementally(
                    events, order, self._group, self._window_ms, open_windows
                )
            )
            emit(changes)
            self._table.replace(
                last_per_key(changes.drop("added"), [self._group], ["window_start"]),
                batch_id,
            )


def topology_counts(
    records: DataFrame,
    sink: str,
    state: str,
    topology: Topology = DEDUPLICATED_COUNTS,
    steps: StepRegistry | None = None,
    state_ttl_seconds: float | None = STATE_TTL_SECONDS,
    expected_keys: int = EXPECTED_KEYS,
) -> DataStreamWriter:
    """Run a topology and upsert each micro-batch's updated counts into the table at `sink`."""
    spark = records.sparkSession
    run_steps = topology.resolve(steps)
    processed = run_steps(
        topology.read(records, steps),
        create_stateful_runner(spark, state, state_ttl_seconds, expected_keys),
    )
    open_windows = OpenWindows(spark, state, topology.group, topology.window_ms)
    counts = count_table(spark, sink, topology.group)

    def process_batch(events: DataFrame, batch_id: BatchId) -> None:
        def upsert_counts(changes: DataFrame) -> None:
            counts.upsert(
                changes.where("added > 0").selectExpr(
                    "* EXCEPT (added)", "now() AS updated_at"
                ),
                batch_id,
            )

        if topology.counts_late_events:
            counts.add(count_all(events, topology.group, topology.window_ms), batch_id)
        else:
            open_windows.advance(
                materialize(events), RECORD_ORDER, batch_id, upsert_counts
            )

    return foreach_batch(
        processed.select(*RECORD_POSITION, topology.group, "occurred_at"),
        state,
        process_batch,
    )


def topic_to_topic(
    messages: DataFrame,
    sink: str,
    state: str,
    topology: Topology = DEDUPLICATED_COUNTS,
    steps: StepRegistry | None = None,
    value_format: str = "avro",
    dead_letters: str | None = None,
    state_ttl_seconds: float | None = STATE_TTL_SECONDS,
    expected_keys: int = EXPECTED_KEYS,
) -> DataStreamWriter:
    """Decode messages, run a topology and publish updated counts to the topic at `sink`.

    Messages that fail to decode go to the table at `dead_letters`, which defaults to a path under `state`.
    """
    if topology.counts_late_events:
        raise ValueError("only a table can take counts that include late events")
    spark = messages.sparkSession
    run_steps = topology.resolve(steps)
    decoded = topics.decode(messages, topics.EVENT_LAYOUT, value_format)
    events = topology.read(topics.as_records(decoded.where("reason IS NULL")), steps)
    processed = run_steps(
        events, create_stateful_runner(spark, state, state_ttl_seconds, expected_keys)
    )
    open_windows = OpenWindows(spark, state, topology.group, topology.window_ms)
    count_topic = topics.TopicSink(spark, sink)
    dead_letter_table = Table(spark, dead_letters or f"{state}/dead_letters")

    def process_batch(
        batch_df: DataFrame, malformed: DataFrame, batch_id: BatchId
    ) -> None:
        def publish_counts(changes: DataFrame) -> None:
            fields = (
                f"{topology.group} AS event_type",
                "window_start",
                "event_count AS count",
            )
            updated_counts = changes.where("added > 0").selectExpr(*fields)
            count_topic.publish(
                topics.encode(updated_counts, topics.COUNT_LAYOUT, value_format),
                batch_id,
            )

        dead_letter_table.append(malformed, batch_id)
        open_windows.advance(batch_df, RECORD_ORDER, batch_id, publish_counts)

    return foreach_batch_with_side_inputs(
        processed,
        [decoded.where("reason IS NOT NULL").drop("decoded")],
        state,
        process_batch,
        "append",
    )


def deduplicated_log(
    records: DataFrame,
    sink: str,
    state: str,
    state_ttl_seconds: float | None = STATE_TTL_SECONDS,
    expected_keys: int = EXPECTED_KEYS,
) -> DataStreamWriter:
    """Deduplicate records within 24 hours of event time and append them to the table at `sink`."""
    events = as_events(records)
    log_table = Table(records.sparkSession, sink)
    run_processor = create_stateful_runner(
        records.sparkSession, state, state_ttl_seconds, expected_keys
    )
    deduped_positions = run_processor(
        events.drop("event_type", "payload"), RECORD_ORDER, dedup()
    ).select(*RECORD_POSITION)

    def process_batch(
        batch_df: DataFrame, positions: DataFrame, batch_id: BatchId
    ) -> None:
        matched = batch_df.join(positions, list(RECORD_POSITION), "left_semi")
        first_row_ids = summarize(matched, RECORD_POSITION, "min(_row) AS _row")
        duplicate_row_ids = materialize(
            batch_df.select("_row").join(first_row_ids, "_row", "left_anti")
        )
        log_table.append(
            batch_df.join(duplicate_row_ids, "_row", "left_anti").drop("_row"), batch_id
        )

    return foreach_batch_with_side_inputs(
        events, [deduped_positions], state, process_batch, "append"
    )


def closed_window_counts(
    records: DataFrame, sink: str, state: str, window_minutes: int = 1
) -> DataStreamWriter:
    """Append each window's final count to the table at `sink` when a later event of the same type closes it."""
    open_windows = OpenWindows(
        records.sparkSession, state, window_ms=window_minutes * MINUTE_MS
    )
    sink_table = Table(records.sparkSession, sink)

    def process_batch(events: DataFrame, batch_id: BatchId) -> None:
        def append_closed_windows(changes: DataFrame) -> None:
            latest_windows = summarize(
                changes, ["event_type"], "max(window_start) AS window_start"
            )
            sink_table.append(
                changes.join(
                    latest_windows, ["event_type", "window_start"], "left_anti"
                ).drop("added"),
                batch_id,
            )

        open_windows.advance(events, RECORD_ORDER, batch_id, append_closed_windows)

    return foreach_batch(
        as_events(records).drop("event_id", "payload"), state, process_batch
    )


def watermarked_counts(
    records: DataFrame,
    sink: str,
    state: str,
    window_minutes: int = 1,
    grace_seconds: int = 0,
) -> DataStreamWriter:
    """Count events per type and window using Spark's watermark.

    This needs the least state, but all types share one watermark that only advances between batches,
    so whether a late event is counted depends on which batch it arrives in.
    """
    configure_rocksdb_state_store(records.sparkSession)
    events = records.where(f"occurred_at BETWEEN 1 AND {MAX_TIMESTAMP_MS}").selectExpr(
        "coalesce(event_type, '') AS event_type",
        "timestamp_millis(occurred_at) AS event_time",
    )
    window_counts = summarize(
        events.withWatermark("event_time", f"{grace_seconds} seconds"),
        ["event_type", f"window(event_time, '{window_minutes} minutes')"],
        "count(*) AS event_count",
    )
    changes = window_counts.selectExpr(
        "event_type", "unix_millis(window.start) AS window_start", "event_count"
    )
    return foreach_batch(
        changes, state, count_table(records.sparkSession, sink).upsert
    ).outputMode("update")
