"""Deduplication and windowed count jobs for the event topic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventweir.config import load_config
from eventweir.functions.clock import DAY_MS, MINUTE_MS, floor_div
from eventweir.functions.literals import quoted
from eventweir.operators import dedup, forecast, storage, windows
from eventweir.operators.payloads import with_user_id
from eventweir.operators.relational import union_by_name, summarize
from eventweir.plans.processors import first_sighting
from eventweir.plans.topology import (
    DEDUPLICATED_COUNTS,
    Step,
    StepRegistry,
    Topology,
    parse_topologies,
)
from eventweir.session import run_concurrently
from eventweir.sources import topics
from eventweir.sources.daily_table import load_daily
from eventweir.sources.inputs import (
    EVENT_FIELDS,
    RECORD_ORDER,
    RECORD_POSITION,
    Inputs,
    read_table,
)
from eventweir.sources.scratch import resolve_output_path, scratch_scope
from eventweir.sources.table import IntegrityError, Table, load, save
from eventweir.streaming import counts
from eventweir.streaming.runner import replay_to_sink
from eventweir.streaming.state import STATE_TTL_SECONDS

_ARRIVAL_COL = RECORD_ORDER[0]
_RECORD_ID = ("partition_id", "record_offset")


def _read_records(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "topic_records").select(
        *RECORD_POSITION, *EVENT_FIELDS
    )


def _read_event_times(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read only the topic columns needed to count by event type."""
    return _read_records(spark, data).select(
        *RECORD_POSITION, "event_type", "occurred_at"
    )


def window_counts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count deduplicated events per type and minute in batch, with no grace period, matching the stream processor."""
    return DEDUPLICATED_COUNTS.count(_read_records(spark, data))


def stream_window_counts(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    state_ttl_seconds: float | None = STATE_TTL_SECONDS,
) -> DataFrame:
    """Replay the topic through the stream processor and return the resulting count table."""
    records = _read_records(spark, data).drop("payload")
    job = counts.topology_counts
    sink = replay_to_sink(
        records,
        _ARRIVAL_COL,
        output,
        job,
        ["event_id"],
        state_ttl_seconds=state_ttl_seconds,
    )
    return load_daily(spark, sink).drop("updated_at")


def replay_topic_to_topic(
    messages: DataFrame,
    output: str | None = None,
    value_format: str = "avro",
    **options,
) -> DataFrame:
    """Replay a table of messages through `counts.topic_to_topic` and return the latest count published per window."""
    arrival_expr = "unix_micros(timestamp)"
    job_options = {"value_format": value_format, **options}
    changelog_df = load(
        messages.sparkSession,
        replay_to_sink(
            messages,
            arrival_expr,
            output,
            counts.topic_to_topic,
            ["key"],
            **job_options,
        ),
    )
    latest_df = topics.latest_messages(
        changelog_df, topics.COUNT_LAYOUT, ["event_type", "window_start"], value_format
    )
    return latest_df.selectExpr(
        "event_type",
        "window_start",
        "count AS event_count",
        "lower(hex(value)) AS value_hex",
    )


def configured_topology_counts(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    topologies: str | None = None,
    steps: StepRegistry | None = None,
) -> DataFrame:
    """Run every counting job defined in the `topologies` file, writing each to its own table."""
    definitions = parse_topologies(
        load_config(spark, topologies, "topologies.json")["topologies"], steps
    )
    records = _read_records(spark, data)
    output_dir = resolve_output_path(spark, output)

    def run_topology(topology: Topology) -> DataFrame:
        return save(
            topology.count(records, steps), f"{output_dir}/{topology.name}"
        ).selectExpr(
            f"{quoted(topology.name)} AS definition",
            f"{topology.group} AS group_value",
            "window_start",
            "event_count",
        )

    with scratch_scope(spark):
        return union_by_name(
            run_concurrently(
                spark, *(partial(run_topology, topology) for topology in definitions)
            )
        )


def custom_stream_processors(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Count daily active users per event type using stateful processors registered by name.

    Records with a user id are deduplicated by event id, then by user, type and day, keeping the first occurrence.
    Late records always count toward the day they occurred.
    """
    steps = StepRegistry().register_processor("first_sighting", first_sighting)
    steps.register_step(
        "identify_user", lambda events: with_user_id(events).drop("payload")
    )
    daily_users = Topology(
        "daily_users",
        [
            Step("identify_user"),
            Step("first_sighting", {"keys": ["event_id"]}),
            Step(
                "first_sighting",
                {"keys": ["user_id", "event_type", floor_div("occurred_at", DAY_MS)]},
            ),
        ],
        window_minutes=DAY_MS // MINUTE_MS,
        counts_late_events=True,
    )
    records = _read_records(spark, data)
    job = counts.topology_counts
    sink = replay_to_sink(
        records,
        _ARRIVAL_COL,
        output,
        job,
        ["event_id"],
        topology=daily_users,
        steps=steps,
    )
    return load_daily(spark, sink).selectExpr(
        "event_type", "window_start", "event_count AS active_users"
    )


def stream_dedup_events(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    state_ttl_seconds: float | None = STATE_TTL_SECONDS,
) -> DataFrame:
    """Stream the topic into a log, deduplicating by event id within 24 hours of event time."""
    records = _read_records(spark, data)
    job = counts.deduplicated_log
    sink = replay_to_sink(
        records,
        _ARRIVAL_COL,
        output,
        job,
        ["event_id"],
        state_ttl_seconds=state_ttl_seconds,
    )
    return load(spark, sink).select(
        *_RECORD_ID, "event_id", "event_type", "occurred_at"
    )


def stream_closed_windows(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the topic and emit each minute's count once, when its window closes, for append-only consumers."""
    return load(
        spark,
        replay_to_sink(
            _read_event_times(spark, data),
            _ARRIVAL_COL,
            output,
            counts.closed_window_counts,
        ),
    )


def stream_watermarked_counts(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the topic and count per type and minute using a global watermark, which may drop late events."""
    sink = replay_to_sink(
        _read_event_times(spark, data), _ARRIVAL_COL, output, counts.watermarked_counts
    )
    return load_daily(spark, sink)


def edge_dedup_with_expiry(spark: SparkSession, data: Inputs) -> DataFrame:
    """Flag the records that would be rejected by a dedup key with a 24-hour TTL from arrival."""
    return dedup.mark_duplicates(_read_records(spark, data))


def duplicate_event_ids(spark: SparkSession, data: Inputs) -> DataFrame:
    """List duplicate event ids, distinguishing exact replays from ids reused with different content."""
    return dedup.repeated_ids(_read_records(spark, data))


def approx_distinct_events(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate distinct event ids per day and overall, to size dedup state and monitor the duplicate rate."""
    return dedup.estimate_distinct_ids(_read_records(spark, data))


def window_count_changelog(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write the count changelog: one record per on-time event, keyed by type, with its window's running count."""
    columns = [*_RECORD_ID, "event_type", "window_start", "running_count"]
    running_counts_df = windows.running_counts(
        windows.as_events(_read_event_times(spark, data)), RECORD_ORDER
    ).select(*columns)
    updates = topics.encode(
        running_counts_df.selectExpr("*", "running_count AS count"),
        topics.COUNT_LAYOUT,
        "json",
    ).drop("count")
    return save(updates, f"{resolve_output_path(spark, output)}/count_updates").select(
        *columns
    )


def late_arrivals(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """List the events that arrived after their window closed, and write their count per type."""
    output_dir = resolve_output_path(spark, output)
    late_df = windows.late_events(
        windows.as_events(_read_event_times(spark, data)), RECORD_ORDER
    )
    saved_df = save(
        late_df.select(
            *_RECORD_ID, "event_type", "window_start", "stream_time", "late_by_ms"
        ),
        f"{output_dir}/late",
    )
    save(
        summarize(saved_df, ["event_type"], "count(*) AS late_records"),
        f"{output_dir}/late_per_type",
    )
    return saved_df


def grace_period_tradeoff(
    spark: SparkSession,
    data: Inputs,
    grace_seconds: Sequence[int] = (0, 60, 300, 3600, 86_400),
) -> DataFrame:
    """Count the events of each type that would be dropped under each grace period, to help choose one."""
    return windows.count_dropped_by_grace_period(
        windows.as_events(_read_event_times(spark, data)), RECORD_ORDER, grace_seconds
    )


def rebuild_window_counts(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Recompute counts from stored events, including late ones, and replace the table if the totals reconcile."""
    events = read_table(spark, data, "raw_events")

    def validate_total_count(rebuilt_df: DataFrame) -> None:
        actual_count = rebuilt_df.selectExpr("coalesce(sum(event_count), 0)").first()[0]
        expected_count = events.count()
        if actual_count != expected_count:
            raise IntegrityError(
                f"the rebuilt counts cover {actual_count} events, but {expected_count} are stored"
            )

    return Table(spark, f"{resolve_output_path(spark, output)}/counts").replace(
        windows.count_all(events), check=validate_total_count
    )


def regional_counter_merge(spark: SparkSession, data: Inputs) -> DataFrame:
    """Merge regional grow-only counters into one global count per type and window."""
    return storage.global_counts(read_table(spark, data, "count_updates"))


def traffic_forecast(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Forecast the last week's hourly volume per type from earlier weeks, and write the holdout errors."""
    output_dir = resolve_output_path(spark, output)
    backtest_df = save(
        forecast.backtest_last_week(_read_records(spark, data)),
        f"{output_dir}/forecast",
    )
    save(forecast.holdout_errors(backtest_df), f"{output_dir}/errors")
    return backtest_df.drop("week_before")
