"""Streaming sinks for event and count tables (file-backed or JDBC) and for topic replay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventweir.operators import storage
from eventweir.operators.firsts import drop_later_duplicates
from eventweir.operators.skew import attach
from eventweir.session import run_concurrently
from eventweir.sources.daily_table import DailyTable
from eventweir.sources.inputs import RECORD_ORDER, UPDATE_ORDER, read_rows
from eventweir.sources.jdbc import DatabaseTable
from eventweir.sources.table import BatchId, Table, get_or_create_table
from eventweir.streaming.runner import foreach_batch
from eventweir.streaming.state import (
    count_id_occurrences,
    foreach_batch_with_side_inputs,
    deduplicate_events,
)


def get_dead_letter_table(spark: SparkSession, sink: str, path: str | None) -> Table:
    """Return the dead-letter table at `path`, which defaults to `<sink>_dead_letters`."""
    return Table(spark, path or f"{sink.rstrip('/')}_dead_letters")


def event_sink(
    records: DataFrame,
    sink: str,
    state: str,
    dead_letters: str | None = None,
    start_from: str | None = None,
) -> DataStreamWriter:
    """Insert the first record for each event id into the append-only table at `sink`.

    A new table is seeded with the events at `start_from` if given, and otherwise starts empty.
    """
    spark = records.sparkSession
    event_table = (
        get_or_create_table(read_rows(spark, start_from), sink)
        if start_from
        else Table(spark, sink)
    )
    dead_letter_table = get_dead_letter_table(spark, sink, dead_letters)

    def process_batch(
        batch_df: DataFrame, id_counts: DataFrame, batch_id: BatchId
    ) -> None:
        def insert_events() -> None:
            event_table.append(
                storage.to_event_table_rows(
                    deduplicate_events(
                        storage.storable(batch_df), id_counts, RECORD_ORDER
                    )
                ),
                batch_id,
            )

        run_concurrently(
            spark,
            insert_events,
            lambda: dead_letter_table.append(
                storage.dead_letters(batch_df.drop("_row")), batch_id
            ),
        )

    validated = storage.mark_storable(records)
    id_count_stream = count_id_occurrences(
        storage.storable(validated), event_table, f"{state}/stored"
    )
    return foreach_batch_with_side_inputs(
        validated, [id_count_stream], state, process_batch, split_by=storage.IS_STORABLE
    )


def count_sink(
    updates: DataFrame, sink: str, state: str, dead_letters: str | None = None
) -> DataStreamWriter:
    """Upsert counts into the table at `sink`, keeping the last update produced regardless of arrival order."""
    counts = DailyTable(
        updates.sparkSession, sink, storage.REGIONAL_COUNT_KEY, "window_start"
    )
    dead_letter_table = get_dead_letter_table(updates.sparkSession, sink, dead_letters)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            updates.sparkSession,
            lambda: counts.upsert(
                storage.complete_updates(batch_df), batch_id, newest_by=UPDATE_ORDER
            ),
            lambda: dead_letter_table.append(
                storage.incomplete_updates(batch_df), batch_id
            ),
        )

    return foreach_batch(updates, state, process_batch)


def database_event_sink(
    records: DataFrame,
    sink: str,
    state: str,
    table: str = "events",
    more_columns: Sequence[str] = ("source_dc", "source_region"),
    dead_letters: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Insert the first record for each event id into `table` in the database at the URL `sink`."""
    event_table = DatabaseTable(
        records.sparkSession, sink, table, ["event_id"], properties
    )
    dead_letter_table = Table(
        records.sparkSession, dead_letters or f"{state}/dead_letters"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        deduped = drop_later_duplicates(
            storage.storable(batch_df), "event_id", [*RECORD_ORDER, "_row"]
        )
        event_table.write(
            storage.to_event_table_rows(deduped, *more_columns), on_conflict="ignore"
        )
        dead_letter_table.append(storage.dead_letters(batch_df.drop("_row")), batch_id)

    return foreach_batch_with_side_inputs(
        storage.mark_storable(records),
        [],
        state,
        process_batch,
        split_by=storage.IS_STORABLE,
    )


def database_count_sink(
    updates: DataFrame,
    sink: str,
    state: str,
    table: str = "counts",
    dead_letters: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Upsert counts into `table` in the database at the URL `sink`, keeping the last update delivered."""
    counts = DatabaseTable(
        updates.sparkSession, sink, table, storage.REGIONAL_COUNT_KEY, properties
    )
    dead_letter_table = Table(
        updates.sparkSession, dead_letters or f"{state}/dead_letters"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts.write(storage.latest_updates(batch_df), on_conflict="update")
        dead_letter_table.append(storage.incomplete_updates(batch_df), batch_id)

    return foreach_batch(updates, state, process_batch)


def redeliver(
    records: DataFrame,
    sink: str,
    state: str,
    committed: DataFrame | None = None,
    shift: int = 0,
) -> DataStreamWriter:
    """Append records to the table at `sink`, starting from the `committed` offsets rewound by `shift`.

    `committed` has a `committed_offset` per `partition_id`. Partitions without one are replayed in full.
    """
    sink_table = Table(records.sparkSession, sink)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if committed is not None:
            offset_filter = f"committed_offset IS NULL OR record_offset >= committed_offset - {int(shift)}"
            batch_df = (
                attach(batch_df, committed, ["partition_id"])
                .where(offset_filter)
                .selectExpr(*batch_df.columns)
            )
        sink_table.append(batch_df, batch_id)

    return foreach_batch(records, state, process_batch)
