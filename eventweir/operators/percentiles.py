"""Exact percentiles without collecting all of a group's values in one task.

The built-in `percentile` holds every distinct value of a group in one task. Here the first pass
counts values in narrow logarithmic bins to find the few bins that contain the target ranks.
The second pass ranks only the values in those bins. Both passes aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.operators.relational import summarize
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize

# Round values down to their eight leading bits, giving fewer than 15,000 bins, each under 1% wide.
_DROPPED_BITS = "greatest(length(bin(IF(value < 0, ~value, value))) - 8, 0)"
_BIN = f"shiftleft(shiftright(value, {_DROPPED_BITS}), {_DROPPED_BITS})"


def percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute the named quantiles and non-null count (`group_size`) for each key with a non-null `value`.

    `value` must be an integer expression and `keys` must be non-null. Each result is linearly interpolated
    at position quantile * (n - 1) of the sorted values. It is returned as a decimal so that
    threshold comparisons are exact.
    """
    positions = {
        name: f"{quantile}BD * (group_size - 1)" for name, quantile in quantiles.items()
    }
    values = df.selectExpr(*keys, f"bigint({value}) AS value").where(
        "value IS NOT NULL"
    )
    binned = values.selectExpr("*", f"{_BIN} AS bin")
    partition_cols = ", ".join(keys)

    bins = summarize(binned, [*keys, "bin"], "count(*) AS bin_size").selectExpr(
        "*",
        f"sum(bin_size) OVER (PARTITION BY {partition_cols} ORDER BY bin) - bin_size AS below",
        f"sum(bin_size) OVER (PARTITION BY {partition_cols}) AS group_size",
    )
    has_target_rank = " OR ".join(
        f"({pos} > below - 1 AND {pos} < below + bin_size)"
        for pos in positions.values()
    )
    candidates = attach(
        binned, materialize(bins.where(has_target_rank)), [*keys, "bin"], "inner"
    )

    value_counts = summarize(
        candidates, [*keys, "bin", "below", "group_size", "value"], "count(*) AS copies"
    )
    ranked = value_counts.repartition(*keys).selectExpr(
        "*",
        f"below + sum(copies) OVER (PARTITION BY {partition_cols}, bin ORDER BY value) AS ranks_through",
    )
    percentile_exprs = (
        f"{_interpolation_expr(pos)} AS {name}" for name, pos in positions.items()
    )
    return summarize(ranked, [*keys, "group_size"], *percentile_exprs)


def _interpolation_expr(position: str) -> str:
    lower = f"min(value) FILTER (WHERE ranks_through > floor({position}))"
    upper = f"min(value) FILTER (WHERE ranks_through > ceil({position}))"
    weight = f"max({position} % 1)"
    return f"CAST({lower} * (1 - {weight}) + {upper} * {weight} AS DECIMAL(26, 6))"


def micros_to_ms(micros: str) -> str:
    """Build an expression that converts microseconds to floating-point milliseconds."""
    return f"double({micros}) / 1000"
