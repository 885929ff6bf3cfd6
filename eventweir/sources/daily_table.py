"""Keyed time-series tables, partitioned by day so that a micro-batch rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from eventweir.functions.clock import DAY_MS, floor_div
from eventweir.operators.relational import last_per_key, union_by_name, sum_per_key
from eventweir.sources.scratch import materialize_and_measure
from eventweir.sources.table import BatchId, Table, load

DAY_COLUMN = "epoch_day"
_FILE_BYTES = 64 * 1024**2


class DailyTable:
    """A table with one row per `key`, partitioned by the day of `epoch_ms_expr`, an expression over the key columns."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], epoch_ms_expr: str
    ):
        self.key, self._millis = list(key), epoch_ms_expr
        self._table = Table(spark, path, partition_by=DAY_COLUMN)

    def upsert(
        self, changes: DataFrame, batch_id: BatchId, newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert rows by key. On conflict, the existing row is kept only if it is newer according to `newest_by`."""

        def merge_latest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
            combined = union_by_name(
                [incoming.selectExpr("*", "true AS _is_change"), existing]
            )
            return last_per_key(
                combined, [DAY_COLUMN, *self.key], [*newest_by, "_is_change"]
            ).drop("_is_change")

        self._merge(changes, batch_id, merge_latest)

    def add(
        self,
        increments: DataFrame,
        batch_id: BatchId,
        derived_columns: Sequence[str] = (),
    ) -> None:
        """Add `increments` to the stored totals by key and recompute `derived_columns`."""

        def merge_totals(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
            combined = union_by_name([incoming, existing]).select(*incoming.columns)
            return sum_per_key(combined, [*self.key, DAY_COLUMN]).selectExpr(
                "*", *derived_columns
            )

        self._merge(increments, batch_id, merge_totals)

    def _merge(
        self, changes: DataFrame, batch_id: BatchId, merge_fn: Callable[..., DataFrame]
    ) -> None:
        # Consume the changes even for a replayed batch, because Spark commits its state store only when they are read.
        incoming = changes.selectExpr(
            "*", f"string({floor_div(self._millis, DAY_MS)}) AS {DAY_COLUMN}"
        )
        incoming, days = materialize_and_measure(incoming, f"collect_set({DAY_COLUMN})")
        existing = self._table.read_if_present(set(days))
        # Write day partitions in parallel and split large ones across multiple files.
        num_files = (
            _estimated_bytes(union_by_name([incoming, existing])) // _FILE_BYTES + 1
        )
        num_tasks = min(
            max(len(days), num_files),
            int(incoming.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        merged = merge_fn(existing, incoming).repartition(
            num_tasks, DAY_COLUMN, pmod(xxhash64(*self.key), num_files)
        )
        self._table.replace(merged, batch_id, partitions=set(days))


def load_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read a `DailyTable`, dropping its day partition column."""
    return load(spark, path).drop(DAY_COLUMN)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
