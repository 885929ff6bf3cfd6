"""Jobs that load, validate and maintain the event and count tables.

Jobs that modify the event table operate on a copy of the `raw_events` input table, created under
their output path on the first run.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.clock import to_epoch_millis, to_utc_date
from eventweir.functions.literals import constant, quoted
from eventweir.operators import claim_check, storage
from eventweir.operators.relational import (
    first_per_key,
    union_by_name,
    sum_per_key,
    summarize,
    without,
)
from eventweir.sources.files import Folder
from eventweir.sources.inputs import (
    EVENT_FIELDS,
    RECORD_ORDER,
    UPDATE_ORDER,
    Inputs,
    read_table,
)
from eventweir.sources.jdbc import DatabaseTable
from eventweir.sources.monthly_events import MonthlyEvents
from eventweir.sources.scratch import (
    materialize_and_measure,
    resolve_output_path,
    scratch_scope,
)
from eventweir.sources.table import (
    IntegrityError,
    Table,
    load,
    save,
    get_or_create_table,
)
from eventweir.streaming import sinks
from eventweir.streaming.runner import replay, replay_to_sink

SINK_GROUP = "raw-sink"

# Columns that each record schema version has in addition to the event fields.
SCHEMA_VERSIONS = {
    1: (),
    2: ("source_dc",),
    3: ("source_dc", "source_region"),
    4: ("source_region",),
}

DEFAULT_LOOKUPS = {
    "by_type": {"event_type": "refund_issued"},
    "by_time": {"start": "2025-01-31T23:00", "end": "2025-02-01T01:00"},
    "by_both": {"event_type": "purchase", "start": "2025-01-24", "end": "2025-01-29"},
}


def _seed_event_table(spark: SparkSession, data: Inputs, output_path: str) -> Table:
    return get_or_create_table(
        read_table(spark, data, "raw_events"), f"{output_path}/events"
    )


def _write_monthly_events(
    spark: SparkSession, data: Inputs, output: str | None
) -> MonthlyEvents:
    return MonthlyEvents(spark, f"{resolve_output_path(spark, output)}/events").store(
        read_table(spark, data, "raw_events")
    )


def _embedded_database_url(folder: Folder) -> str:
    """Return the URL of the database in `folder`: Derby if one exists, so its streams can resume, otherwise SQLite."""
    if not folder.path.startswith("file:"):
        raise ValueError(
            f"a database file can't be kept in {folder.path}; give a url, or an output on a shared mount"
        )
    path = folder.path.removeprefix("file:")
    return (
        f"jdbc:derby:{path}/database"
        if folder.has("database/seg0")
        else f"sqlite:{path}/database.sqlite"
    )


def stream_raw_sink(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the topic into the event table, deduplicating by id, and return the table with an `inserted` flag."""
    output_path = resolve_output_path(spark, output)
    events = get_or_create_table(
        read_table(spark, data, "raw_events").selectExpr("*", "true AS preloaded"),
        f"{output_path}/sink",
    )
    replay_to_sink(
        read_table(spark, data, "topic_records"),
        RECORD_ORDER[0],
        output_path,
        sinks.event_sink,
    )
    return events.read().selectExpr(*EVENT_FIELDS, "preloaded IS NULL AS inserted")


def stream_counts_upsert(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the stream of regional count updates into a keyed table (last write wins) and return the table."""
    sink = replay_to_sink(
        read_table(spark, data, "count_updates"),
        UPDATE_ORDER[0],
        output,
        sinks.count_sink,
    )
    return load(spark, sink).select(
        *storage.REGIONAL_COUNT_KEY, "event_count", "update_id"
    )


def stream_database_sink(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    url: str | None = None,
    event_table: str = "events",
    count_table: str = "counts",
) -> DataFrame:
    """Stream events and count updates into the database at `url`, and return the stored totals per event type.

    `url` is a JDBC URL or `sqlite:PATH`. If omitted, `database.sqlite` is created under
    `output`, which must then be on a mount shared by all executors.
    """
    output_path = resolve_output_path(spark, output)
    url = url or _embedded_database_url(Folder(spark, output_path))
    for source, order_cols, sink_fn, table in [
        ("topic_records", RECORD_ORDER, sinks.database_event_sink, event_table),
        ("count_updates", UPDATE_ORDER, sinks.database_count_sink, count_table),
    ]:
        stream_path = f"{output_path}/{source}"
        job = partial(
            sink_fn,
            sink=url,
            state=f"{stream_path}/state",
            table=table,
            dead_letters=f"{stream_path}/dead_letters",
        )
        replay(
            read_table(spark, data, source), order_cols[0], f"{stream_path}/feed", job
        )
    events = DatabaseTable(spark, url, event_table, ["event_id"]).read()
    counts = DatabaseTable(spark, url, count_table, storage.REGIONAL_COUNT_KEY).read()
    location_flags = (
        "int(source_dc IS NOT NULL) AS with_dc",
        "int(source_region IS NOT NULL) AS with_region",
    )
    metrics = [
        events.selectExpr(
            "event_type",
            "1 AS events",
            "octet_length(payload) AS payload_bytes",
            *location_flags,
        ),
        counts.selectExpr(
            "event_type", "1 AS count_rows", "event_count AS count_total"
        ),
    ]
    return sum_per_key(union_by_name(metrics), ["event_type"])


def raw_events_upsert(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the topic into the event table, keeping the latest record for each event id.

    The table's `outcome` column records the effect of the most recent upsert on each row.
    """
    output_path = resolve_output_path(spark, output)
    records = read_table(spark, data, "topic_records")
    events = Table(spark, f"{output_path}/events")
    stored = events.read() if events.exists() else read_table(spark, data, "raw_events")
    save(storage.dead_letters(records), f"{output_path}/dead_letters")
    return events.replace(storage.upsert_latest(stored, records)).select(
        *EVENT_FIELDS, "outcome"
    )


def raw_events_strict_insert(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Load the topic only if no record violates the primary key. Returns the violations."""
    output_path = resolve_output_path(spark, output)
    records = read_table(spark, data, "topic_records")
    events = _seed_event_table(spark, data, output_path)
    violations = save(
        storage.key_violations(events.read(), records), f"{output_path}/violations"
    )
    if violations.isEmpty():
        events.append(storage.to_event_table_rows(storage.storable(records)))
    return violations


def sink_dead_letters(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Split the topic into records valid for the event table and dead letters, and return the dead letters."""
    output_path = resolve_output_path(spark, output)
    records = read_table(spark, data, "topic_records")
    save(storage.storable(records), f"{output_path}/storable")
    dead_letters = save(storage.dead_letters(records), f"{output_path}/dead_letters")
    save(
        summarize(dead_letters, ["reason"], "count(*) AS records"),
        f"{output_path}/dead_letters_per_reason",
    )
    return dead_letters.select(
        "partition_id", "record_offset", "appended_at", "event_id", "reason"
    )


def sink_schema_evolution(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Load the topic in schema version order, adding new columns to the event table as they appear.

    Unknown newer versions are loaded with the latest known schema.
    """
    events = _seed_event_table(spark, data, resolve_output_path(spark, output))
    records = storage.storable(read_table(spark, data, "topic_records")).drop("headers")
    deduplicated = first_per_key(
        records, ["event_id"], ["coalesce(schema_version, 1)", *RECORD_ORDER]
    )
    new_records = without(deduplicated, events.read(), ["event_id"]).selectExpr(
        "*", f"least(greatest(schema_version, 1), {max(SCHEMA_VERSIONS)}) AS layout"
    )
    with scratch_scope(spark):
        new_records, versions = materialize_and_measure(
            new_records, "collect_set(layout)"
        )
        for version in sorted(versions):
            events.append(
                storage.to_event_table_rows(
                    new_records.where(f"layout = {version}"), *SCHEMA_VERSIONS[version]
                )
            )
    stored = events.read()
    location_cols = (
        name if name in stored.columns else f"string(NULL) AS {name}"
        for name in ("source_dc", "source_region")
    )
    return stored.selectExpr("event_id", "event_type", "occurred_at", *location_cols)


def sink_reconciliation(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    sink_group: str = SINK_GROUP,
) -> DataFrame:
    """Reconcile the event table with the topic and report lost, modified and pending events."""
    output_path = resolve_output_path(spark, output)
    stored = read_table(spark, data, "raw_events")
    records = read_table(spark, data, "topic_records")
    duplicate = (
        summarize(stored, ["event_id"], "count(*) AS copies")
        .where("copies > 1")
        .first()
    )
    if duplicate:
        raise IntegrityError(
            f"the event table holds the id {duplicate.event_id!r} {duplicate.copies} times"
        )
    commits = read_table(spark, data, "offset_commits")
    differences = save(
        storage.reconcile_records(stored, records, commits, sink_group),
        f"{output_path}/differences",
    )
    labeled_rows = [
        records.selectExpr("'topic' AS subject"),
        stored.selectExpr("'table' AS subject"),
        differences.selectExpr("state AS subject"),
    ]
    save(
        summarize(union_by_name(labeled_rows), ["subject"], "count(*) AS row_count"),
        f"{output_path}/totals",
    )
    return differences


def backfill_renamed_column(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    old: str = "source_dc",
    new: str = "source_region",
) -> DataFrame:
    """Archive the topic with column `new` backfilled from `old`, and reconcile the daily row counts."""
    records = read_table(spark, data, "topic_records")
    day_expr = f"{to_utc_date('appended_at')} AS day"
    output_path = resolve_output_path(spark, output)
    report = Table(spark, f"{output_path}/report")

    def validate_row_counts(written: DataFrame) -> None:
        combined = union_by_name(
            [
                records.selectExpr("*", "false AS is_copy"),
                written.selectExpr("*", "true AS is_copy"),
            ]
        )
        daily_counts = summarize(
            combined,
            [day_expr],
            "count_if(NOT is_copy) AS rows_before",
            "count_if(is_copy) AS rows_after",
            f"count_if(NOT is_copy AND {new} IS NULL AND {old} IS NOT NULL) AS backfilled",
            f"count_if(is_copy AND {new} IS NULL) AS still_null",
            f"count_if(is_copy AND {new} != {old}) AS conflicts",
        )
        if (
            mismatch := report.replace(daily_counts)
            .where("rows_before != rows_after")
            .first()
        ):
            raise IntegrityError(
                f"{mismatch.day} had {mismatch.rows_before} rows, but the copy has {mismatch.rows_after}"
            )

    Table(spark, f"{output_path}/archive").replace(
        storage.fill_renamed(records, old, new), check=validate_row_counts
    )
    return report.read()


def claim_check_payloads(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    threshold_bytes: int = claim_check.LARGE_PAYLOAD_BYTES,
) -> DataFrame:
    """Offload large payloads to a blob table and return checksums of the restored payloads to verify the round trip."""
    output_path = resolve_output_path(spark, output)
    slim_events, blobs = claim_check.split_payloads(
        read_table(spark, data, "raw_events"), threshold_bytes
    )
    stored_blobs = save(
        blobs, f"{output_path}/blobs", write_options=claim_check.BLOB_WRITE_OPTIONS
    )
    restored = claim_check.restore_payloads(
        save(slim_events, f"{output_path}/slim_events"), stored_blobs
    )
    return restored.selectExpr(
        "event_id",
        "size_bytes",
        "inline_payload",
        "blob_url",
        "md5(payload) AS restored_md5",
    )


def partition_events_by_month(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Rewrite the event table partitioned by month and return per-partition statistics."""
    return _write_monthly_events(spark, data, output).months()


def expire_old_months(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    cutoff: str = "2024-12-15",
) -> DataFrame:
    """Drop monthly event partitions that end on or before `cutoff`, and report event counts before and after.

    The monthly table is created on the first run only. The report includes months dropped by earlier runs.
    A run deletes only files that it wrote itself; the `unused_folders` table lists all others that
    are safe to delete.
    """
    output_path = resolve_output_path(spark, output)
    monthly_events = MonthlyEvents(spark, f"{output_path}/events")
    month_history = Table(spark, f"{output_path}/months")
    if not monthly_events.table.exists():
        monthly_events.store(read_table(spark, data, "raw_events"))
    counts = union_by_name(
        [
            monthly_events.months().selectExpr(
                "event_month", "events AS events_before"
            ),
            month_history.read_if_present(),
        ]
    )
    counts_before = month_history.replace(
        summarize(counts, ["event_month"], "max(events_before) AS events_before")
    )
    monthly_events.expire(to_epoch_millis(cutoff))
    unused_folders = constant(monthly_events.table.unused_folders(), "ARRAY<STRING>")
    save(
        spark.range(0, 1, 1, 1).selectExpr(f"explode({unused_folders}) AS folder"),
        f"{output_path}/unused_folders",
    )
    return counts_before.join(
        monthly_events.months(), "event_month", "left"
    ).selectExpr(
        "event_month",
        "events_before",
        "coalesce(events, 0) AS events_after",
        "events IS NULL AS dropped",
    )


def events_by_type_and_time(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    lookups: Mapping[str, Mapping] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """Partition the events by month for selective reads and run named `lookups` by `event_type`, `start` and `end`."""
    monthly_events = _write_monthly_events(spark, data, output)

    def find_events(
        event_type: str | None = None, start: str | None = None, end: str | None = None
    ) -> DataFrame:
        return monthly_events.find(
            event_type, start and to_epoch_millis(start), end and to_epoch_millis(end)
        )

    return union_by_name(
        find_events(**lookup).selectExpr(f"{quoted(name)} AS lookup", *EVENT_FIELDS)
        for name, lookup in lookups.items()
    )
