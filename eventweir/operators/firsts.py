"""Drop rows by arrival position, so that payloads are never shuffled by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize


def arrival_order_expr(order: Sequence[str]) -> str:
    """Build the SQL for `_arrival`, a sortable struct of the integer expressions in `order`."""
    return f"struct({', '.join(f'bigint({expr}) AS _arrival_{i}' for i, expr in enumerate(order))}) AS _arrival"


def drop_arrivals(df: DataFrame, order: Sequence[str], to_drop: DataFrame) -> DataFrame:
    """Drop rows whose `_arrival` position is in `to_drop`. If `to_drop` is small, `df` is not shuffled."""
    positions = materialize(to_drop.select("_arrival"))
    return (
        df.selectExpr("*", arrival_order_expr(order))
        .join(positions, "_arrival", "left_anti")
        .drop("_arrival")
    )


def drop_later_duplicates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    existing: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row for each key not in `existing`. `order` must uniquely identify each row.

    If per-key counts across `df` and earlier rows are already available, pass them in the `claims`
    column of `counted` instead of passing `existing`. Only keys with a count above one are needed.
    """
    if existing is not None and counted is not None:
        raise ValueError("give either the keys that are taken or their counted claims")
    occurrences = df.selectExpr(key, arrival_order_expr(order))
    join_occurrences = partial(
        attach, occurrences, keys=[key], how="inner", keys_first=counted is not None
    )
    if counted is None:
        claims = union_by_name(
            [occurrences, None if existing is None else existing.select(key)]
        )
        count_expr = "count(*)"
    else:
        # This join and the final one share a single scan and shuffle of `occurrences`.
        claims = join_occurrences(counted.select(key, "claims"))
        count_expr = "max(claims)"
    first_expr = f"IF(count(_arrival) >= {count_expr}, min(_arrival), NULL) AS _first"
    duplicate_keys = summarize(
        claims, [key], first_expr, f"{count_expr} AS _claims"
    ).where("_claims > 1")
    return drop_arrivals(
        df, order, join_occurrences(duplicate_keys).where("NOT _arrival <=> _first")
    )
