"""Streaming jobs for service monitoring: quotas, the circuit breaker, request rates, hot users and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.literals import quoted
from eventweir.operators import gateway, metrics, monitoring, sharding, traces
from eventweir.operators.processors import Processor, with_increase
from eventweir.operators.relational import (
    union_by_name,
    summarize,
    with_scalar_subquery,
    without,
)
from eventweir.operators.skew import attach
from eventweir.sources.daily_table import DailyTable
from eventweir.sources.scratch import materialize
from eventweir.sources.table import BatchId, Table
from eventweir.streaming.runner import foreach_batch
from eventweir.streaming.sinks import get_dead_letter_table
from eventweir.streaming.state import (
    foreach_batch_with_side_inputs,
    configure_rocksdb_state_store,
    create_stateful_runner,
)


def quota_usage(
    logs: DataFrame,
    sink: str,
    state: str,
    limit: int = gateway.REQUEST_LIMIT,
    seconds: int = gateway.LIMIT_SECONDS,
    grace_seconds: int = 300,
) -> DataStreamWriter:
    """Incrementally update each client's quota windows in the table at `sink`.

    A window is evicted from state `grace_seconds` after it ends, so the state only holds recently
    active clients. A request that arrives after eviction is still counted, in a separate window.
    """
    usage_table = DailyTable(
        logs.sparkSession, sink, ["client_ip", "opened_at"], "unix_millis(opened_at)"
    )
    state_table = Table(logs.sparkSession, f"{state}/open_windows")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state_table.contains(batch_id):
            return
        windows = materialize(
            gateway.quota_windows(batch_df, seconds, state_table.read_if_present())
        )
        usage_table.add(
            windows.where("requests > 0"), batch_id, gateway.quota_decision_exprs(limit)
        )
        latest_windows = summarize(
            windows, ["client_ip"], "max(opened_at) AS opened_at"
        )
        cutoff_expr = f"max(started_at) - INTERVAL {seconds + grace_seconds} SECONDS"
        active_windows = with_scalar_subquery(
            latest_windows, batch_df, cutoff_expr, "horizon"
        ).where("horizon IS NULL OR opened_at > horizon")
        state_table.replace(active_windows.drop("horizon"), batch_id)

    return foreach_batch(
        logs.select("log_id", "client_ip", "started_at"), state, process_batch
    )


def breaker_watch(logs: DataFrame, sink: str, state: str) -> DataStreamWriter:
    """Incrementally update the circuit breaker checks in the table at `sink`.

    The counts are additive, so the job is stateless and never drops late requests.
    """
    checks_table = DailyTable(
        logs.sparkSession,
        sink,
        ["service", "period_start"],
        "unix_millis(period_start)",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        checks_table.add(
            gateway.circuit_breaker_counts(batch_df),
            batch_id,
            gateway.circuit_breaker_exprs(),
        )

    return foreach_batch(
        logs.select("started_at", "service", "status_code", "network_error"),
        state,
        process_batch,
    )


def live_request_rates(
    samples: DataFrame,
    sink: str,
    state: str,
    dead_letters: str | None = None,
    state_ttl_seconds: float | None = None,
    expected_keys: int = 100_000,
) -> DataStreamWriter:
    """Incrementally update request rates in the table at `sink`, keeping each series' latest sample in state.

    A sample older than the one in state is too late to process and goes to the dead-letter table.
    """
    spark = samples.sparkSession
    series_schema = samples.select(*metrics.SERIES).schema
    rates_table = DailyTable(
        spark, sink, ["dimension", "label_value", "tick"], "unix_millis(tick)"
    )
    dead_letter_table = get_dead_letter_table(spark, sink, dead_letters)
    counters = metrics.filter_metrics(
        samples, *monitoring.RATE_DIMENSIONS.values()
    ).where(metrics.IS_FINITE)
    keyed_samples = counters.selectExpr(
        f"to_json(struct({', '.join(metrics.SERIES)})) AS series",
        "unix_micros(scraped_at) AS instant",
        "sample_value AS value",
        "double(NULL) AS increase",
        "false AS is_late",
    )
    run_processor = create_stateful_runner(
        spark, state, state_ttl_seconds, expected_keys
    )
    increases = run_processor(
        keyed_samples, ["instant", "-value"], Processor(["series"], with_increase)
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        parsed = materialize(batch_df).withColumn(
            "series", from_json("series", series_schema)
        )
        flattened = parsed.selectExpr(
            "series.*", "timestamp_micros(instant) AS scraped_at", "*"
        )
        dead_letter_exprs = (
            "value AS sample_value",
            "'older than the last reading' AS reason",
        )
        dead_letter_table.append(
            flattened.where("is_late").selectExpr(
                *metrics.SERIES, "scraped_at", *dead_letter_exprs
            ),
            batch_id,
        )
        rates_table.add(monitoring.request_rates(flattened), batch_id)

    return foreach_batch(increases, state, process_batch)


def hot_user_watch(
    records: DataFrame, sink: str, state: str, share: float = 0.01, capacity: int = 2000
) -> DataStreamWriter:
    """After each micro-batch, overwrite `sink` with the users that account for more than `share` of all records.

    The state holds `capacity` counters, which bounds the estimation error at total / `capacity`.
    """
    counter_table = Table(records.sparkSession, f"{state}/counters")
    hot_user_table = Table(records.sparkSession, sink)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counter_table.replace(
            sharding.merge_user_counters(
                counter_table.read_if_present(), batch_df, capacity
            ),
            batch_id,
        )
        hot_user_table.replace(
            sharding.frequent_users(counter_table.read(), share), batch_id
        )

    return foreach_batch(records.select("payload"), state, process_batch)


class TraceStore:
    """Stores deduplicated spans and per-trace summaries under `path`, partitioned by `delivery` (batch timestamp)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spans = Table(
            spark, f"{path}/spans", partition_by="delivery", sort_by=["trace_id"]
        )
        self._summaries = Table(spark, f"{path}/summaries", partition_by="delivery")

    def add(
        self, batch_df: DataFrame, trace_index: DataFrame, batch_id: BatchId
    ) -> None:
        """Append new spans and recompute their trace summaries, so a late parent resolves its orphaned spans.

        `trace_index` maps each affected trace to its partitions (`deliveries`). Only those partitions are read.
        """
        partitions = {
            row[0]
            for row in trace_index.selectExpr("explode(deliveries)")
            .distinct()
            .collect()
        }
        existing_spans = self.spans.read_if_present(partitions)
        self.spans.append(
            without(batch_df.drop("_row").distinct(), existing_spans, traces.SPAN_KEY),
            batch_id,
        )
        trace_spans = attach(
            self.spans.read_if_present(partitions),
            trace_index,
            ["trace_id"],
            "left_semi",
        )
        summary_partitions = trace_index.selectExpr(
            "trace_id", "array_min(deliveries) AS delivery"
        )
        summary_dfs = [
            traces.trace_summaries(trace_spans).join(summary_partitions, "trace_id")
        ]
        if self._summaries.exists():
            summary_dfs.append(
                without(
                    self._summaries.read_if_present(partitions),
                    trace_index,
                    ["trace_id"],
                )
            )
        self._summaries.replace(
            union_by_name(summary_dfs), batch_id, partitions=partitions
        )

    def summaries(self) -> DataFrame:
        return self._summaries.read().drop("delivery")

    def trace(self, trace_id: str) -> DataFrame:
        """Return the spans of one trace. Files are sorted by trace id, so the scan skips nearly all Parquet pages."""
        return self.spans.read().where(f"trace_id = {quoted(trace_id)}")


def trace_collector(spans: DataFrame, sink: str, state: str) -> DataStreamWriter:
    """Write spans, which may arrive out of order, to the `TraceStore` at `sink`."""
    configure_rocksdb_state_store(spans.sparkSession)
    # Spark checkpoints the micro-batch timestamp, so a replayed batch gets the same value.
    timestamped_spans = spans.selectExpr(
        "*", "string(unix_millis(current_timestamp())) AS delivery"
    )
    trace_index = summarize(
        timestamped_spans, ["trace_id"], "collect_set(delivery) AS deliveries"
    )
    return foreach_batch_with_side_inputs(
        timestamped_spans,
        [trace_index],
        state,
        TraceStore(spans.sparkSession, sink).add,
    )
