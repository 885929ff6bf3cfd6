"""Validation, merge and topic reconciliation logic for the event and count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.operators.consumers import committed_offsets
from eventweir.operators.relational import first_per_key, last_per_key, summarize
from eventweir.operators.skew import attach
from eventweir.sources.inputs import (
    EVENT_FIELDS,
    RECORD_ORDER,
    RECORD_POSITION,
    UPDATE_ORDER,
)

# Maximum length of the event table's id and type columns.
MAX_KEY_CHARACTERS = 255
COUNT_FIELDS = ("event_type", "window_start", "event_count")
REGIONAL_COUNT_KEY = ("region_name", "event_type", "window_start")
IS_STORABLE = "_is_storable"

_CONTENT = "struct(event_type, occurred_at, payload)"
# Used instead of the full content for equality checks, to avoid shuffling payloads.
_FINGERPRINT = "struct(event_type, occurred_at, unhex(sha2(payload, 256)) AS digest)"


def _missing_field_cases(fields: tuple[str, ...]) -> str:
    return " ".join(f"WHEN {name} IS NULL THEN 'missing {name}'" for name in fields)


_RECORD_ERROR = f"""CASE {_missing_field_cases(EVENT_FIELDS)}
    WHEN length(event_id) > {MAX_KEY_CHARACTERS} THEN 'event_id too long'
    WHEN length(event_type) > {MAX_KEY_CHARACTERS} THEN 'event_type too long' END"""
_UPDATE_ERROR = f"CASE {_missing_field_cases(COUNT_FIELDS)} END"


def mark_storable(records: DataFrame) -> DataFrame:
    """Add the `IS_STORABLE` flag, which `storable` and `dead_letters` reuse to avoid rereading every payload."""
    return records.selectExpr("*", f"{_RECORD_ERROR} IS NULL AS {IS_STORABLE}")


def storable(records: DataFrame) -> DataFrame:
    """Return the records that satisfy the event table's constraints."""
    if IS_STORABLE in records.columns:
        return records.where(IS_STORABLE).drop(IS_STORABLE)
    return records.where(f"{_RECORD_ERROR} IS NULL")


def dead_letters(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their original columns and a `reason`."""
    if IS_STORABLE in records.columns:
        records = records.where(f"NOT {IS_STORABLE}").drop(IS_STORABLE)
    return records.selectExpr("*", f"{_RECORD_ERROR} AS reason").where(
        "reason IS NOT NULL"
    )


def to_event_table_rows(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project events to the event table schema, setting `created_at` to the current timestamp."""
    return events.selectExpr(
        *EVENT_FIELDS, "current_timestamp() AS created_at", *extra_columns
    )


def upsert_latest(target: DataFrame, records: DataFrame) -> DataFrame:
    """Return `target` with the latest valid record per event id upserted, and an `outcome` for each row."""
    incoming = storable(records).selectExpr(
        "event_id", f"{_CONTENT} AS offered", *RECORD_POSITION
    )
    latest = last_per_key(incoming, ["event_id"], RECORD_ORDER).selectExpr(
        "event_id", "offered"
    )
    extra_columns = [
        name
        for name in target.columns
        if name not in (*EVENT_FIELDS, "created_at", "outcome")
    ]
    existing = target.selectExpr(
        "event_id", f"{_CONTENT} AS held", "created_at", *extra_columns
    )
    return existing.join(latest, "event_id", "full").selectExpr(
        "event_id",
        *(f"coalesce(offered, held).{name} AS {name}" for name in EVENT_FIELDS[1:]),
        "IF(held IS NULL, current_timestamp(), created_at) AS created_at",
        *extra_columns,
        "CASE WHEN held IS NULL THEN 'inserted' WHEN offered != held THEN 'updated' ELSE 'unchanged' END AS outcome",
    )


def key_violations(target: DataFrame, records: DataFrame) -> DataFrame:
    """Return valid records whose id already exists in `target` ('stored') or earlier in the load ('repeated')."""
    position = f"struct({', '.join(RECORD_POSITION)})"
    incoming = storable(records).selectExpr("event_id", *RECORD_POSITION)
    id_stats = summarize(
        incoming, ["event_id"], f"min({position}) AS first_record", "count(*) AS copies"
    )
    joined = id_stats.join(
        target.selectExpr("event_id", "true AS is_stored"), "event_id", "left"
    )
    conflicts = attach(
        incoming, joined.where("is_stored OR copies > 1"), ["event_id"], "inner"
    )
    return conflicts.where(f"is_stored OR {position} != first_record").selectExpr(
        "partition_id",
        "record_offset",
        "event_id",
        "IF(is_stored, 'stored', 'repeated') AS reason",
    )


def reconcile_records(
    target: DataFrame, records: DataFrame, commits: DataFrame, sink_group: str
) -> DataFrame:
    """Compare the first valid record per event id with `target` and return the mismatches.

    `state` is 'different' if the stored content differs. An id that is not stored is 'missing' if the
    sink has committed past its offset, and 'pending' otherwise.
    """
    source = storable(records).selectExpr(
        "event_id", *RECORD_POSITION, f"{_FINGERPRINT} AS sent"
    )
    joined = first_per_key(source, ["event_id"], RECORD_ORDER).join(
        target.selectExpr("event_id", f"{_FINGERPRINT} AS held"), "event_id", "left"
    )
    mismatches = joined.where("held IS NULL OR held != sent")
    return attach(
        mismatches, committed_offsets(commits, sink_group), ["partition_id"]
    ).selectExpr(
        "event_id",
        "partition_id",
        "record_offset",
        """CASE WHEN held IS NOT NULL THEN 'different' WHEN record_offset < committed_offset THEN 'missing'
            ELSE 'pending' END AS state""",
    )


def fill_renamed(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Backfill nulls in `new_col` from `old_col`, keeping both columns."""
    return df.selectExpr(
        *(
            f"coalesce({new_col}, {old_col}) AS {new_col}" if name == new_col else name
            for name in df.columns
        )
    )


def incomplete_updates(updates: DataFrame) -> DataFrame:
    """Return the count updates that are missing a required field, with a `reason`."""
    return updates.selectExpr("*", f"{_UPDATE_ERROR} AS reason").where(
        "reason IS NOT NULL"
    )


def complete_updates(updates: DataFrame) -> DataFrame:
    return updates.where(f"{_UPDATE_ERROR} IS NULL")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest complete update per region, event type and window."""
    return last_per_key(complete_updates(updates), REGIONAL_COUNT_KEY, UPDATE_ORDER)


def regional_maxima(updates: DataFrame) -> DataFrame:
    """Return the maximum count per region, event type and window. Can be reapplied to merge partial results."""
    return summarize(
        complete_updates(updates), REGIONAL_COUNT_KEY, "max(event_count) AS event_count"
    )


def global_counts(updates: DataFrame) -> DataFrame:
    """Merge grow-only counters across regions. Out-of-order and duplicate updates do not affect the result."""
    window_keys = ["event_type", "window_start"]
    return summarize(
        regional_maxima(updates),
        window_keys,
        "count(*) AS regions",
        "sum(event_count) AS global_count",
    )
