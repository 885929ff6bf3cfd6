"""Producer and consumer metrics for the topic: lag, retention and lost deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions.clock import (
    DAY_SECONDS,
    HOUR_US,
    SECOND_US,
    period_start,
    to_utc_date,
)
from eventweir.functions.literals import quoted
from eventweir.functions.web import filter_entries_by_name
from eventweir.operators.relational import (
    last_per_key,
    union_by_name,
    summarize,
    with_scalar_subquery,
)
from eventweir.operators.scans import (
    running_max,
    lowest,
    scan_preceding,
    scan_following,
    previous,
)
from eventweir.operators.skew import attach
from eventweir.sources.inputs import COMMIT_ORDER, RECORD_ORDER
from eventweir.sources.scratch import materialize

INGEST_PATH = "/v1/events"
RETENTION_HOURS = 168

_GROUP_PARTITION_KEYS = ["consumer_group", "partition_id"]
_LATEST_OFFSET = (
    f"max_by(committed_offset, struct({', '.join(COMMIT_ORDER)})) AS committed_offset"
)


def committed_offsets(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return a consumer group's latest committed offset per partition, even if an earlier one was higher."""
    group_commits = commits.where(f"consumer_group = {quoted(consumer_group)}")
    return materialize(summarize(group_commits, ["partition_id"], _LATEST_OFFSET))


def _group_partition_offsets(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the `committed_offset` for every group and partition, or null if the group never committed there.

    Groups and partitions depend on the deployment, so this cross product doesn't grow with traffic.
    """
    latest = summarize(commits, _GROUP_PARTITION_KEYS, _LATEST_OFFSET)
    groups = with_scalar_subquery(
        latest.select("consumer_group").distinct(),
        partitions,
        "collect_set(partition_id)",
        "ids",
    )
    return groups.selectExpr("consumer_group", "explode(ids) AS partition_id").join(
        latest, _GROUP_PARTITION_KEYS, "left"
    )


def current_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag, per partition and in total."""
    end_offsets = materialize(
        summarize(records, ["partition_id"], "max(record_offset) + 1 AS end_offset")
    )
    offsets = _group_partition_offsets(commits, end_offsets).join(
        end_offsets, "partition_id"
    )
    return offsets.selectExpr(
        *_GROUP_PARTITION_KEYS,
        "end_offset",
        "committed_offset",
        "end_offset - committed_offset AS offset_lag",
        "sum(end_offset - committed_offset) OVER (PARTITION BY consumer_group) AS group_lag",
    )


def lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag at each commit and its change since the previous commit for the same group and partition."""
    timeline = union_by_name(
        [
            records.selectExpr(
                "partition_id", "appended_at AS happened_at", "record_offset"
            ),
            commits.selectExpr("*", "committed_at AS happened_at"),
        ]
    )
    order = [
        "unix_micros(happened_at)",
        "int(commit_id IS NOT NULL)",
        "coalesce(commit_id, record_offset)",
    ]
    with_end_offset = scan_preceding(
        timeline, ["partition_id"], order, end_offset=running_max("record_offset + 1")
    )
    lags = with_end_offset.where("commit_id IS NOT NULL").selectExpr(
        "commit_id",
        "committed_at",
        *_GROUP_PARTITION_KEYS,
        "end_offset",
        "end_offset - committed_offset AS offset_lag",
    )
    with_prev_lag = scan_preceding(
        lags,
        _GROUP_PARTITION_KEYS,
        COMMIT_ORDER,
        sampled_from=commits,
        lag_before=previous("offset_lag"),
    )
    return with_prev_lag.selectExpr(
        "commit_id",
        *_GROUP_PARTITION_KEYS,
        "end_offset",
        "offset_lag",
        "offset_lag - lag_before AS lag_change",
    )


def unread_and_expired(
    records: DataFrame, commits: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Count each group's unread records and how many of them are past the retention period.

    Each partition is split into ranges at the committed offsets and each range is aggregated once,
    which avoids fanning out records by the number of groups.
    """
    latest = summarize(commits, _GROUP_PARTITION_KEYS, _LATEST_OFFSET)
    boundaries = materialize(
        summarize(latest, ["partition_id"], "collect_set(committed_offset) AS cuts")
    )
    with_max_time = with_scalar_subquery(
        records, records, "max(unix_micros(appended_at))", "newest"
    )
    offset_ranges = materialize(
        summarize(
            attach(with_max_time, boundaries, ["partition_id"]),
            [
                "partition_id",
                "array_max(filter(cuts, cut -> cut <= record_offset)) AS committed_offset",
            ],
            "count(*) AS records",
            f"count_if(newest - unix_micros(appended_at) > {retention_hours * HOUR_US}) AS expired",
            "min(appended_at) AS oldest",
        )
    )
    backlog_window = (
        "OVER (PARTITION BY partition_id ORDER BY committed_offset DESC NULLS LAST)"
    )
    backlogs = union_by_name(
        [offset_ranges, _group_partition_offsets(commits, offset_ranges)]
    ).selectExpr(
        "consumer_group",
        f"sum(records) {backlog_window} AS records",
        f"sum(expired) {backlog_window} AS expired",
        f"min(oldest) {backlog_window} AS oldest",
    )
    return summarize(
        union_by_name(
            [
                backlogs.where("consumer_group IS NOT NULL"),
                latest.select("consumer_group"),
            ]
        ),
        ["consumer_group"],
        "coalesce(sum(records), 0) AS unread",
        "coalesce(sum(expired), 0) AS lost",
        "count_if(expired > 0) AS partitions_hit",
        "min(oldest) AS oldest_unread_at",
    )


def daily_capacity(
    records: DataFrame, retention_days: int = RETENTION_HOURS // 24
) -> DataFrame:
    """Compute daily mean and peak topic throughput, peak partition throughput and retained bytes."""
    partition_stats = summarize(
        records,
        [f"{period_start('appended_at', SECOND_US)} AS second", "partition_id"],
        "count(*) AS arrivals",
        "coalesce(sum(octet_length(payload)), 0) AS bytes",
    )
    per_second_stats = summarize(
        partition_stats,
        ["second"],
        "max(arrivals) AS busiest",
        "sum(arrivals) AS arrivals",
        "sum(bytes) AS bytes",
    )
    daily_stats = summarize(
        per_second_stats,
        [f"{to_utc_date('second')} AS day"],
        "sum(arrivals) AS records",
        "sum(bytes) AS payload_bytes",
        f"sum(arrivals) / {DAY_SECONDS} AS mean_records_per_second",
        "max(arrivals) AS peak_records_per_second",
        "max(busiest) AS peak_partition_records_per_second",
        "max(bytes) AS peak_bytes_per_second",
    )
    retained_bytes = f"sum(payload_bytes) OVER (ORDER BY day RANGE {retention_days - 1} PRECEDING) AS retained_bytes"
    return daily_stats.selectExpr("*", retained_bytes)


def undelivered_requests(
    logs: DataFrame, records: DataFrame, deadline_seconds: int = 30
) -> DataFrame:
    """Find accepted requests whose trace reached the topic after the deadline ('delayed') or never ('lost').

    Requests and deliveries are unioned into one timeline per trace to avoid join fan-out on hot trace ids.
    """
    accepted = logs.where(
        f"request_path = '{INGEST_PATH}' AND status_code = 202"
    ).selectExpr("trace_id", "started_at AS happened_at", "log_id")
    deliveries = records.selectExpr(
        f"explode(transform({filter_entries_by_name('headers', 'traceparent')}, h -> get(split(h.value, '-'), 1))) AS trace_id",
        "appended_at AS happened_at",
        "appended_at",
        "record_offset",
    )
    timeline = union_by_name([accepted, deliveries]).where("trace_id IS NOT NULL")
    order = [
        "unix_micros(happened_at)",
        "int(log_id IS NULL)",
        "coalesce(log_id, record_offset)",
    ]
    is_on_time = f"unix_micros(delivered_at) - unix_micros(happened_at) <= {deadline_seconds * SECOND_US}"
    with_delivery = scan_following(
        timeline, ["trace_id"], order, delivered_at=lowest("appended_at")
    )
    return with_delivery.where(
        f"log_id IS NOT NULL AND ({is_on_time}) IS NOT TRUE"
    ).selectExpr(
        "log_id",
        "trace_id",
        "delivered_at",
        "IF(delivered_at IS NULL, 'lost', 'delayed') AS state",
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per key, as log compaction would. Records with a null key are dropped."""
    return last_per_key(
        records.where("event_id IS NOT NULL"), ["event_id"], RECORD_ORDER
    )
