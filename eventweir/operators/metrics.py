"""Scraped metrics: counter increases, rates, gauges and histogram quantiles.

A series is identified by its metric name and label list. Charts have a point at every tick, a multiple
of 15 seconds. A rate is the increase scraped in a trailing window divided by the window length, with
no extrapolation to the window boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventweir.functions.clock import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    ceil_to,
    period_start,
    to_utc_date,
)
from eventweir.functions.literals import is_one_of
from eventweir.functions.units import DECIMAL
from eventweir.functions.web import first_entry
from eventweir.operators.relational import compute_once, summarize
from eventweir.operators.scans import lowest, scan_preceding, scan_following, previous

TICK_US = 15 * SECOND_US
RATE_SECONDS = 30
STALE_AFTER_US = 5 * MINUTE_US

SERIES = ("metric", "labels")
SCRAPE_ORDER = ("unix_micros(scraped_at)",)

_INFINITY = "double('Infinity')"
IS_FINITE = f"abs(sample_value) < {_INFINITY}"
_SERIES_TEXT = "concat_ws(',', transform(labels, l -> concat(coalesce(l.name, ''), '=', coalesce(l.value, ''))))"


def label(name: str) -> str:
    """Build an expression for a label's value, defaulting to '' if it is missing or null."""
    return f"coalesce({first_entry('labels', name)}.value, '')"


def increase(value: str, previous_value: str) -> str:
    """Build an expression for a counter's increase, treating a decrease as a reset to 0."""
    return f"IF({value} < {previous_value}, {value}, {value} - {previous_value})"


def filter_metrics(samples: DataFrame, *names: str) -> DataFrame:
    return samples.where(is_one_of("metric", names))


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep one finite `value` per series and timestamp, taking the maximum among duplicates."""
    return summarize(
        samples.where(IS_FINITE), [*SERIES, "scraped_at"], "max(sample_value) AS value"
    )


def with_previous_value(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add the series' `previous_value`, with no lookback limit."""
    return scan_preceding(
        deduplicate_samples(samples),
        SERIES,
        SCRAPE_ORDER,
        sampled_from=samples,
        previous_value=previous("value"),
    )


def compute_counter_increases(samples: DataFrame) -> DataFrame:
    """Add `increase` to counter samples. It is null for the first sample of a series."""
    return with_previous_value(samples).selectExpr(
        "*", f"{increase('value', 'previous_value')} AS increase"
    )


def with_valid_until(samples: DataFrame) -> DataFrame:
    """Add `valid_until` in microseconds: the earliest of the next scrape, a NaN end marker or the staleness timeout."""
    scrapes = summarize(
        samples,
        [*SERIES, "scraped_at"],
        f"max(sample_value) FILTER (WHERE {IS_FINITE}) AS value",
    )
    scanned = scan_following(
        scrapes,
        SERIES,
        SCRAPE_ORDER,
        sampled_from=samples,
        next_scrape=lowest(SCRAPE_ORDER[0]),
    )
    return scanned.where("value IS NOT NULL").selectExpr(
        *scrapes.columns,
        f"least(next_scrape, unix_micros(scraped_at) + {STALE_AFTER_US}) AS valid_until",
    )


def _explode_ticks(df: DataFrame, until: str) -> DataFrame:
    """Explode each row into one row per `tick` from its scrape time (inclusive) to `until` (exclusive)."""
    first_tick = ceil_to("unix_micros(scraped_at)", TICK_US)
    ticks = f"explode(sequence({first_tick}, {until} - 1, {TICK_US})) AS tick_us"
    exploded = df.where(f"{first_tick} < {until}").selectExpr("*", ticks)
    return exploded.selectExpr(*df.columns, "timestamp_micros(tick_us) AS tick")


def explode_rate_ticks(
    counter_increases: DataFrame, seconds: int = RATE_SECONDS
) -> DataFrame:
    """Explode each increase to every tick whose trailing window contains its scrape time."""
    non_null_increases = counter_increases.where("increase IS NOT NULL")
    return _explode_ticks(
        non_null_increases, f"unix_micros(scraped_at) + {seconds * SECOND_US}"
    )


def explode_valid_ticks(valid_samples: DataFrame) -> DataFrame:
    """Forward-fill each sample to every tick before its `valid_until`."""
    return _explode_ticks(valid_samples, "valid_until")


def histogram_quantiles(
    bucket_increases: DataFrame,
    by: Mapping[str, str] | None = None,
    seconds: int = RATE_SECONDS,
    **quantiles: float,
) -> DataFrame:
    """Compute quantiles per tick and `by` group from cumulative buckets whose upper bound is the `le` label.

    Each quantile is interpolated within the first bucket whose cumulative count reaches its rank.
    If that is the +Inf bucket, the highest finite bound is returned.
    """
    by = by or {}
    keys = [*by, "tick"]
    bound = rf"try_cast(regexp_extract({label('le')}, r'\A(?:\+Inf|{DECIMAL})\z', 0) AS DOUBLE)"
    with_bounds = compute_once(bucket_increases, bound, "bound").selectExpr(
        *(f"{expression} AS {name}" for name, expression in by.items()),
        "scraped_at",
        "increase",
        "bound",
    )
    windowed = explode_rate_ticks(with_bounds.where("bound > 0"), seconds)

    partition_by = f"PARTITION BY {', '.join(keys)}"
    buckets = summarize(
        windowed, [*keys, "bound"], "sum(increase) AS reached"
    ).selectExpr(
        "*",
        f"lag(bound, 1, 0) OVER ({partition_by} ORDER BY bound) AS lower_bound",
        f"lag(reached, 1, 0) OVER ({partition_by} ORDER BY bound) AS reached_below",
        f"max(IF(bound = {_INFINITY}, reached, NULL)) OVER ({partition_by}) AS observations",
        f"min(bound) OVER ({partition_by}) < {_INFINITY} AS has_finite_bound",
    )

    def quantile_expr(quantile: float) -> str:
        rank = f"observations * {round(quantile * 1_000_000)} / 1000000"
        estimate = f"lower_bound + (bound - lower_bound) * try_divide({rank} - reached_below, reached - reached_below)"
        return f"min_by(IF(bound = {_INFINITY}, lower_bound, {estimate}), bound) FILTER (WHERE reached >= {rank})"

    return summarize(
        buckets.where("has_finite_bound AND observations > 0"),
        keys,
        *(
            f"{quantile_expr(quantile)} AS {name}"
            for name, quantile in quantiles.items()
        ),
    )


def _stringify_labels(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "metric", f"{_SERIES_TEXT} AS labels", "scraped_at", "sample_value"
    )


def hourly_increases(samples: DataFrame) -> DataFrame:
    """Compute the hourly increase and reset count for each counter series."""
    counters = samples.where(
        "endswith(metric, '_total') OR endswith(metric, '_bucket')"
    )
    return summarize(
        compute_counter_increases(_stringify_labels(counters)),
        [
            "metric",
            "labels AS series",
            f"{period_start('scraped_at', HOUR_US)} AS hour_start",
        ],
        "count(*) AS samples",
        "coalesce(sum(increase), 0) AS increase",
        "count_if(value < previous_value) AS resets",
    )


def daily_series_stats(samples: DataFrame) -> DataFrame:
    """Compute the latest value, maximum, mean and sum per series and day."""
    return summarize(
        deduplicate_samples(_stringify_labels(samples)),
        ["metric", "labels AS series", f"{to_utc_date('scraped_at')} AS day"],
        "count(*) AS samples",
        "max_by(value, scraped_at) AS latest_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "sum(value) AS sum_value",
    )


def label_cardinalities(
    samples: DataFrame, limit: int = 100, sketch_bits: int = 14
) -> DataFrame:
    """Estimate each label's cardinality per metric. The default HyperLogLog size has a standard error of 0.8%."""
    entries = samples.selectExpr("metric", "inline(labels)").where(
        "name IS NOT NULL AND value IS NOT NULL"
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {sketch_bits})) AS distinct_values"
    return summarize(entries, ["metric", "name AS label_name"], estimate).selectExpr(
        "*", f"distinct_values > {limit} AS over_limit"
    )
