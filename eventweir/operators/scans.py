"""Running aggregates per key that stay parallel under data skew.

A window partitioned by key sends all rows of the key to one task. Here large keys are range
partitioned into slices, using sampled boundaries. Each slice is scanned independently and then
combined with a one-row aggregate of the preceding slices. The boundaries affect only load
balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from eventweir.functions.literals import count_below
from eventweir.operators.relational import summarize
from eventweir.operators.skew import key_hash, rows_per_task

# Slice size is the row count per core, clamped to between 1/16 and 1/4 of the per-task row limit.
_SLICES_PER_TASK = (16, 4)
# Together these bound the sample collected to the driver, regardless of input size.
_SAMPLES_PER_SLICE = 8
_MAX_SLICES = 32_768


class Scan(NamedTuple):
    """A running aggregate of `value`, defined by three SQL templates.

    `running` is its window function, `per_slice` aggregates a whole slice, and `combined` merges
    the partial results from a row's own slice (`near`) and from all preceding slices (`far`).
    """

    value: str
    running: str
    per_slice: str
    combined: str


def running_max(value: str) -> Scan:
    return Scan(value, "max({value})", "max({value})", "greatest({near}, {far})")


def lowest(value: str) -> Scan:
    return Scan(value, "min({value})", "min({value})", "least({near}, {far})")


def total(value: str) -> Scan:
    """Build a scan that sums the preceding rows, yielding 0 for a key's first row."""
    return Scan(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def previous(value: str) -> Scan:
    """Build a scan that yields the previous row's value, like `lag`, even if it is null."""
    wrapped_value = f"named_struct('held', {value})"
    return Scan(
        wrapped_value,
        "last({value})",
        "max_by({value}, {position})",
        "coalesce({near}, {far}).held",
    )


def scan_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sampled_from: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add a column per scan that aggregates the preceding rows of the same key, excluding the current row.

    `keys` must be non-null columns and `order` a list of non-null integer expressions.
    Ties in `order` are broken arbitrarily. Sampling the slice boundaries evaluates `df` eagerly;
    if that is expensive, pass a cheaper source with the same keys and order as `sampled_from`.
    """
    sort_key = (
        f"array({', '.join(f'bigint({expr})' for expr in (key_hash(keys), *order))})"
    )
    boundaries = _sample_slice_boundaries(
        df if sampled_from is None else sampled_from, sort_key
    )
    # If no key is sliced, partition by the keys alone so a downstream aggregation can reuse the shuffle.
    partitioned = df if boundaries else df.repartition(*keys)
    hashed = partitioned.selectExpr("*", f"{key_hash(keys)} AS _hash")
    sliced = hashed.selectExpr("*", f"{_slice_number(sort_key, boundaries)} AS _slice")
    slice_keys = ["_hash", "_slice", *keys]
    scanned = sliced.selectExpr(
        "*",
        *(
            f"{_running_window_expr(scan, scan.value, slice_keys, order)} AS _near_{name}"
            for name, scan in scans.items()
        ),
    )
    if boundaries:
        prefix_aggregates = _scan_preceding_slices(
            sliced.where(_is_sliced_key(boundaries)), keys, sort_key, scans
        )
        scanned = scanned.join(prefix_aggregates, slice_keys, "left")
    result_exprs = (
        f"{scan.combined.format(near=f'_near_{name}', far=f'_far_{name}' if boundaries else 'NULL')} AS {name}"
        for name, scan in scans.items()
    )
    return scanned.selectExpr(*df.columns, *result_exprs)


def scan_following(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sampled_from: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Aggregate the following rows by running `scan_preceding` in reverse order; `previous` acts as `lead`."""
    return scan_preceding(
        df, keys, [f"~({expr})" for expr in order], sampled_from, **scans
    )


def _sample_slice_boundaries(df: DataFrame, sort_key: str) -> list[list[int]]:
    """Return sorted boundaries that split large keys evenly, each a key hash followed by order values."""
    row_count = df.count()
    min_rows, max_rows = (
        rows_per_task(df) // num_slices for num_slices in _SLICES_PER_TASK
    )
    rows_per_core = row_count // df.sparkSession.sparkContext.defaultParallelism
    rows_per_slice = max(
        min(rows_per_core, max_rows), min_rows, row_count // _MAX_SLICES, 1
    )
    if row_count <= 2 * rows_per_slice:
        return []
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.sample(stride / rows_per_slice, seed=0).selectExpr(sort_key).collect()
    samples_by_key = groupby(
        sorted(row[0] for row in sample), key=lambda position: position[0]
    )
    return [
        boundary
        for _, positions in samples_by_key
        for boundary in list(positions)[stride::stride]
    ]


def _is_sliced_key(cuts: list[list[int]]) -> str:
    return (
        f"_hash IN ({', '.join(map(str, sorted({boundary[0] for boundary in cuts})))})"
    )


def _slice_number(sort_key: str, cuts: list[list[int]]) -> str:
    return (
        f"IF({_is_sliced_key(cuts)}, {count_below(sort_key, cuts, 'array<bigint>')}, 0)"
        if cuts
        else "0"
    )


def _running_window_expr(
    scan: Scan, value: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    return f"""{scan.running.format(value=value)} OVER (PARTITION BY {", ".join(keys)}
        ORDER BY {", ".join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _scan_preceding_slices(
    sliced: DataFrame, keys: Sequence[str], sort_key: str, scans: dict[str, Scan]
) -> DataFrame:
    """For each slice, aggregate all preceding slices of the same key."""
    slice_aggregates = summarize(
        sliced,
        ["_hash", "_slice", *keys],
        *(
            f"{scan.per_slice.format(value=scan.value, position=sort_key)} AS _{name}"
            for name, scan in scans.items()
        ),
    )
    prefix_exprs = (
        f"{_running_window_expr(scan, f'_{name}', keys, ['_slice'])} AS _far_{name}"
        for name, scan in scans.items()
    )
    return slice_aggregates.selectExpr("_hash", "_slice", *keys, *prefix_exprs)
