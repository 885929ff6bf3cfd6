"""Relational helpers shared by most operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.functions import json_text


def summarize(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and aggregate with `agg_exprs`, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def compute_once(df: DataFrame, expression: str, output_col: str) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into each filter on it, but not a generator's output.
    """
    computed = df.selectExpr("*", f"{expression} AS _computed")
    return computed.selectExpr(
        "* EXCEPT (_computed)", f"explode_outer(array(_computed)) AS {output_col}"
    )


def with_json_members(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the `json_text.members` of `json_col`. Apply `compute_once` before filtering on derived values."""
    return df.selectExpr("*", f"{json_text.members(json_col)} AS {output_col}")


def with_scalar_subquery(
    df: DataFrame, source_df: DataFrame, agg_expr: str, output_col: str
) -> DataFrame:
    """Add one aggregate of `source_df` to every row, as a scalar subquery."""
    return df.withColumn(output_col, source_df.selectExpr(agg_expr).scalar())


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def without(
    df: DataFrame, excluded_df: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    """Anti-join `df` with `excluded_df` on the given columns, or return `df` if `excluded_df` is None."""
    return (
        df
        if excluded_df is None
        else df.join(excluded_df, list(on), "left_anti").select(*df.columns)
    )


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, treating null as zero."""
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in df.columns if name not in keys
    )
    return summarize(df, keys, *sum_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation before the shuffle avoids skew from hot keys."""
    return _one_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key; see `first_per_key`."""
    return _one_per_key(df, keys, order, "max_by")


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    deduplicated = summarize(
        df,
        keys,
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _picked",
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_picked.`{name}`" for name in df.columns)
    )
