"""Streaming ingestion, standalone or combined with the event storage and counting stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.clock import MINUTE_MS, floor_to
from eventweir.operators import ingest, storage
from eventweir.operators.firsts import arrival_order_expr, drop_arrivals
from eventweir.operators.payloads import PROCESSORS, Processors
from eventweir.operators.relational import union_by_name, sum_per_key
from eventweir.plans.registry import Registry
from eventweir.plans.rules import RequestRule
from eventweir.session import run_concurrently
from eventweir.sources.inputs import REQUEST_ORDER
from eventweir.sources.publisher import Publisher
from eventweir.sources.table import BatchId, Table
from eventweir.streaming.counts import OpenWindows, count_table
from eventweir.streaming.state import (
    count_id_occurrences,
    foreach_batch_with_side_inputs,
    deduplicate_events,
)


def ingest_requests(
    requests: DataFrame,
    sink: str,
    state: str,
    registry: Registry,
    deduplicate: bool = True,
    processors: Processors = PROCESSORS,
    rules: Sequence[RequestRule] = (),
) -> DataStreamWriter:
    """Validate, enrich, deduplicate and publish requests, writing `topics`, `quarantine` and `tallies` under `sink`.

    The `tallies` table counts `published` events and `duplicates` per type. Deduplication state never expires.
    """
    publisher = Publisher(requests.sparkSession, sink)
    stats_table = Table(requests.sparkSession, f"{sink}/tallies")
    validated = ingest.validate_requests(requests, registry, processors, rules)
    group_keys = ("event_type", "topic")

    def write_batch(
        batch_df: DataFrame, accepted: DataFrame, batch_id: BatchId
    ) -> None:
        published = _publish_and_quarantine(publisher, batch_df, accepted, batch_id)
        # Duplicates are computed as valid requests minus published events.
        deltas = [
            ingest.valid_events(batch_df).selectExpr(
                *group_keys, "0L AS published", "1L AS duplicates"
            ),
            published.selectExpr(*group_keys, "1L AS published", "-1L AS duplicates"),
        ]
        stats_table.replace(
            sum_per_key(
                union_by_name([*deltas, stats_table.read_if_present()]), group_keys
            ),
            batch_id,
        )

    def deduplicate_and_write(
        batch_df: DataFrame, id_counts: DataFrame, batch_id: BatchId
    ) -> None:
        write_batch(
            batch_df,
            deduplicate_events(
                batch_df.where(ingest.IS_VALID), id_counts, REQUEST_ORDER
            ),
            batch_id,
        )

    if not deduplicate:
        return foreach_batch_with_side_inputs(
            validated,
            [],
            state,
            lambda batch_df, batch_id: write_batch(batch_df, batch_df, batch_id),
        )
    id_count_stream = count_id_occurrences(
        validated.where(ingest.IS_VALID), publisher.topics, f"{state}/published"
    )
    return foreach_batch_with_side_inputs(
        validated, [id_count_stream], state, deduplicate_and_write
    )


def requests_to_tables(
    requests: DataFrame,
    sink: str,
    state: str,
    registry: Registry,
    processors: Processors = PROCESSORS,
    rules: Sequence[RequestRule] = (),
) -> DataStreamWriter:
    """Run the end-to-end pipeline in one query: ingest, store each event once, and count per type and minute.

    Writes `topics`, `quarantine`, `events`, `dead_letters` and `counts` under `sink`. Each stage
    commits independently, so a restart only reruns the uncommitted stages.
    """
    spark = requests.sparkSession
    publisher = Publisher(spark, sink)
    validated = ingest.validate_requests(requests, registry, processors, rules)
    event_table = Table(spark, f"{sink}/events")
    dead_letter_table = Table(spark, f"{sink}/dead_letters")
    counts = count_table(spark, f"{sink}/counts")
    open_windows = OpenWindows(spark, state)

    def process_batch(
        batch_df: DataFrame, id_counts: DataFrame, batch_id: BatchId
    ) -> None:
        accepted = deduplicate_events(
            batch_df.where(ingest.IS_VALID), id_counts, REQUEST_ORDER
        )
        published = _publish_and_quarantine(publisher, batch_df, accepted, batch_id)
        already_stored = published.join(
            id_counts.where("is_marked"), "event_id", "left_semi"
        ).selectExpr(arrival_order_expr(REQUEST_ORDER))
        new_events = drop_arrivals(
            storage.storable(published), REQUEST_ORDER, already_stored
        )
        inserted, _ = run_concurrently(
            spark,
            lambda: event_table.append(
                storage.to_event_table_rows(new_events), batch_id
            ),
            lambda: dead_letter_table.append(storage.dead_letters(published), batch_id),
        )

        def add_counts(on_time_counts: DataFrame) -> None:
            # Late events are computed as published events minus on-time events.
            window_expr = f"{floor_to('occurred_at', MINUTE_MS)} AS window_start"
            deltas = [
                on_time_counts.where("added > 0").selectExpr(
                    *counts.key, "added AS event_count", "-added AS late_count"
                ),
                published.selectExpr("event_type", window_expr, "1L AS late_count"),
                inserted.selectExpr("event_type", window_expr, "1L AS inserted_count"),
            ]
            counts.add(union_by_name(deltas), batch_id)

        open_windows.advance(published, REQUEST_ORDER, batch_id, add_counts)

    id_count_stream = count_id_occurrences(
        validated.where(ingest.IS_VALID),
        publisher.topics,
        f"{state}/published",
        marked_by=event_table,
    )
    return foreach_batch_with_side_inputs(
        validated, [id_count_stream], state, process_batch
    )


def _publish_and_quarantine(
    publisher: Publisher, validated: DataFrame, accepted: DataFrame, batch_id: BatchId
) -> DataFrame:
    """Publish events from accepted requests and quarantine rejected requests. Return the published events."""
    return run_concurrently(
        validated.sparkSession,
        lambda: publisher.topics.append(ingest.valid_events(accepted), batch_id),
        lambda: publisher.quarantine.append(ingest.rejections(validated), batch_id),
    )[0]
