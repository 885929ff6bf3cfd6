"""Tumbling event-time windows, with and without late-event handling.

Each group tracks its own stream time, the maximum event time seen so far. A window closes as soon
as stream time reaches its end; there is no grace period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import MINUTE_MS, MIN_BIGINT, floor_to
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.scans import running_max, scan_preceding, total
from eventweir.sources.inputs import RECORD_POSITION

# Default values for event fields that could not be decoded.
_FIELD_DEFAULTS = {
    "event_id": "''",
    "event_type": "''",
    "occurred_at": "0",
    "payload": "''",
}


def as_events(records: DataFrame) -> DataFrame:
    """Select the record position and available event fields from topic records, filling null fields with defaults."""
    fields = (
        f"coalesce({name}, {_FIELD_DEFAULTS[name]}) AS {name}"
        for name in _FIELD_DEFAULTS
        if name in records.columns
    )
    return records.selectExpr(*RECORD_POSITION, *fields)


def _window_start(window_ms: int) -> str:
    return f"{floor_to('occurred_at', window_ms)} AS window_start"


def count_all(
    events: DataFrame, group_key: str = "event_type", window_ms: int = MINUTE_MS
) -> DataFrame:
    """Count events per group and window, including late events."""
    return summarize(
        events, [group_key, _window_start(window_ms)], "count(*) AS event_count"
    )


def mark_late(
    events: DataFrame,
    order: Sequence[str],
    group_key: str = "event_type",
    window_ms: int = MINUTE_MS,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Add `window_start`, `stream_time` (the maximum event time of the group's preceding events) and `is_late`."""
    return scan_preceding(
        events, [group_key], order, sampled_from, stream_time=running_max("occurred_at")
    ).selectExpr(
        "*",
        _window_start(window_ms),
        f"stream_time IS NOT NULL AND occurred_at < {floor_to('stream_time', window_ms)} AS is_late",
    )


def count_on_time(
    events: DataFrame,
    order: Sequence[str],
    group_key: str = "event_type",
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count events per group and window, excluding those that arrived after their window closed."""
    return count_all(
        mark_late(events, order, group_key, window_ms).where("NOT is_late"),
        group_key,
        window_ms,
    )


def count_incrementally(
    events: DataFrame,
    order: Sequence[str],
    group_key: str,
    window_ms: int,
    open_windows: DataFrame | None,
) -> DataFrame:
    """Compute `count_on_time` incrementally, resuming from each group's latest window in `open_windows`.

    Returns those windows and any that the new events update, with the total `event_count` and the
    increment `added`. Each open window is treated as one event that is weighted by its count and sorts first.
    """
    combined = events.selectExpr("*", "bigint(NULL) AS carried")
    if open_windows is not None:
        prior_counts = open_windows.selectExpr(
            group_key, "window_start AS occurred_at", "event_count AS carried"
        )
        combined = union_by_name([combined, prior_counts])
    nulls_first_order = [f"coalesce({sort_key}, {MIN_BIGINT})" for sort_key in order]
    return summarize(
        mark_late(
            combined, nulls_first_order, group_key, window_ms, sampled_from=events
        ).where("NOT is_late"),
        [group_key, "window_start"],
        "sum(coalesce(carried, 1)) AS event_count",
        "count_if(carried IS NULL) AS added",
    )


def late_events(
    events: DataFrame, order: Sequence[str], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return late events with `late_by_ms`, the difference between stream time and the end of their window."""
    late = (
        mark_late(events, order, "event_type", window_ms)
        .where("is_late")
        .drop("is_late")
    )
    return late.selectExpr(
        "*", f"try_subtract(stream_time, window_start + {window_ms}) AS late_by_ms"
    )


def count_dropped_by_grace_period(
    events: DataFrame,
    order: Sequence[str],
    grace_seconds: Sequence[int],
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count the late events per type that would still be dropped under each grace period."""
    lateness_ms = f"coalesce(try_subtract(stream_time, window_start + {window_ms}), {~MIN_BIGINT})"
    drop_counts = ", ".join(
        f"{grace}, count_if(is_late AND {lateness_ms} >= {grace * 1000})"
        for grace in grace_seconds
    )
    flagged = mark_late(events, order, "event_type", window_ms)
    type_stats = summarize(
        flagged, ["event_type"], "count(*) AS events", f"map({drop_counts}) AS losses"
    )
    grace_stats = type_stats.selectExpr(
        "event_type", "explode(losses) AS (grace_seconds, lost)", "events"
    )
    return grace_stats.selectExpr("*", "lost / events AS lost_share")


def running_counts(
    events: DataFrame, order: Sequence[str], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return on-time events with `running_count`, the window's cumulative count including the current event."""
    on_time = mark_late(events, order, "event_type", window_ms).where("NOT is_late")
    windowed = events.selectExpr("*", _window_start(window_ms))
    counted = scan_preceding(
        on_time,
        ["event_type", "window_start"],
        order,
        sampled_from=windowed,
        counted=total("1"),
    )
    return counted.selectExpr(
        *events.columns, "window_start", "counted + 1 AS running_count"
    )
