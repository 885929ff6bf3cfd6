"""The event table partitioned by event-time month, for retention and partition pruning."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.clock import (
    INVALID_MONTH,
    MAX_TIMESTAMP_MS,
    MIN_BIGINT,
    event_month,
)
from eventweir.functions.literals import quoted
from eventweir.operators.relational import summarize
from eventweir.sources.table import Table


class MonthlyEvents:
    """Events partitioned by `event_month` and sorted by type and time for data skipping with Parquet statistics."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            partition_by="event_month",
            sort_by=["event_type", "occurred_at"],
        )

    def store(self, events_df: DataFrame) -> MonthlyEvents:
        """Overwrite the table. Range partitioning splits a large month or event type across multiple files."""
        with_month_df = events_df.selectExpr(
            "*", f"{event_month('occurred_at')} AS event_month"
        )
        self.table.replace(
            with_month_df.repartitionByRange(
                "event_month", "event_type", "occurred_at", "event_id"
            )
        )
        return self

    def months(self) -> DataFrame:
        """Return the event count, payload size and event-time range of each partition."""
        return summarize(
            self.table.read(),
            ["event_month"],
            "count(*) AS events",
            "sum(octet_length(payload)) AS payload_bytes",
            "min(occurred_at) AS min_occurred_at",
            "max(occurred_at) AS max_occurred_at",
        )

    def month(self, year_month: str) -> DataFrame:
        """Read the events in one partition, such as '2025-01'."""
        return self.table.read().where(f"event_month = {quoted(year_month)}")

    def find(
        self,
        event_type: str | None = None,
        start_ms: int | None = None,
        end_ms: int | None = None,
    ) -> DataFrame:
        """Filter events by type, by the range [start_ms, end_ms), or both. Partitions outside the range are pruned."""
        min_ms = MIN_BIGINT if start_ms is None else start_ms
        max_ms = ~MIN_BIGINT if end_ms is None else end_ms - 1
        month_filter = f"event_month >= '{_month_of(min_ms)}' AND event_month <= '{_month_of(max_ms)}'"
        if min_ms < 0 or max_ms > MAX_TIMESTAMP_MS:
            month_filter += f" OR event_month = '{INVALID_MONTH}'"
        in_range_df = self.table.read().where(
            f"({month_filter}) AND occurred_at >= {min_ms} AND occurred_at <= {max_ms}"
        )
        return (
            in_range_df
            if event_type is None
            else in_range_df.where(f"event_type = {quoted(event_type)}")
        )

    def expire(self, cutoff_ms: int) -> None:
        """Drop partitions whose month ends at or before the cutoff. Events without a valid month are retained."""
        cutoff_month = _month_of(cutoff_ms)
        self.table.drop_partitions(
            lambda month: month != INVALID_MONTH and month < cutoff_month
        )


def _month_of(epoch_ms: int) -> str:
    return f"{datetime.fromtimestamp(min(max(epoch_ms, 0), MAX_TIMESTAMP_MS) // 1000, UTC):%Y-%m}"
