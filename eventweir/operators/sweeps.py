"""Ordered per-key processing, for rules where a row's result depends on the results of earlier rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventweir.operators.skew import SplitRows, key_hash, rows_per_task, split_oversized

# A sweep streams its rows, so a task can process this multiple of its in-memory row limit.
_SWEEP_ALLOWANCE = 8

Kernel = Callable[..., Iterator[pa.RecordBatch]]


def split_for_sweep(
    df: DataFrame, keys: Sequence[str], sampled_from: DataFrame | None = None
) -> SplitRows:
    """Split out the skewed keys that are too large for a single sweep task."""
    return split_oversized(df, keys, _SWEEP_ALLOWANCE * rows_per_task(df), sampled_from)


def sweep(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    kernel: Kernel,
    added_columns_ddl: str,
) -> DataFrame:
    """Stream rows through `kernel`, grouped by `key` and sorted by `order`, without holding a whole group in memory."""
    hashed = df.repartition(key).selectExpr("*", f"{key_hash([key])} AS _hash")
    ordered = hashed.sortWithinPartitions("_hash", key, *order).drop("_hash")
    return ordered.mapInArrow(
        partial(kernel, key=key),
        StructType([*df.schema, *StructType.fromDDL(added_columns_ddl)]),
    )
