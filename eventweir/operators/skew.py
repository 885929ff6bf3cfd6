"""Detection of keys that are too large for one task, and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from eventweir.operators.relational import summarize

ROWS_PER_TASK_SETTING = "spark.eventweir.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
_SAMPLES_AT_LIMIT = 32


class SplitRows(NamedTuple):
    """Rows split by their key's row count. `oversized` is None if every key fits in one task."""

    ordinary: DataFrame
    oversized: DataFrame | None
    total: int


def rows_per_task(rows: DataFrame) -> int:
    """Return the approximate maximum number of rows that one task should hold in memory."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def split_oversized(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    sampled_from: DataFrame | None = None,
) -> SplitRows:
    """Isolate the keys with more than about `limit` rows, so that each can be distributed across tasks.

    Key sizes are estimated from a sample of `rows`, or of the cheaper source `sampled_from`. The
    estimates affect only how a key is processed, never the result. At most about one key hash per
    `limit` rows is collected to the driver.
    """
    source_df = rows if sampled_from is None else sampled_from
    row_count = source_df.count()
    if row_count <= limit:
        return SplitRows(rows, None, row_count)
    fraction = min(1.0, _SAMPLES_AT_LIMIT / limit)
    sample = source_df.selectExpr(*keys).sample(fraction, seed=0)
    key_counts = summarize(
        sample, [f"{key_hash(keys)} AS key_hash"], "count(*) AS sampled"
    )
    oversized_hashes = [
        str(row.key_hash)
        for row in key_counts.where(f"sampled > {limit * fraction}").collect()
    ]
    if not oversized_hashes:
        return SplitRows(rows, None, row_count)
    is_oversized = f"{key_hash(keys)} IN ({', '.join(oversized_hashes)})"
    return SplitRows(
        rows.where(f"NOT {is_oversized}"), rows.where(is_oversized), row_count
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_first: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup` many-to-one, letting adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. Neither holds next to an aggregation on the same keys. Adding the key
    hash to the join keys gives the join its own shuffles. With `keys_first` the join sorts by the keys
    before their hash, so a downstream aggregation on them avoids another sort.
    """
    hash_expr = f"{key_hash(keys)} AS _key_hash"
    join_keys = [*keys, "_key_hash"] if keys_first else ["_key_hash", *keys]
    joined = rows.selectExpr("*", hash_expr).join(
        lookup.selectExpr("*", hash_expr), join_keys, how
    )
    return joined.drop("_key_hash")
