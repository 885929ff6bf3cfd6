"""Forecast a week of hourly traffic per event type from daily and weekly seasonality.

Several simple models are backtested on the last week of history, and the one with the lowest error
is selected. Medians preserve recurring peaks and ignore one-off spikes of any size.
The models are fitted to total traffic, since rare types have too little data to estimate their own
seasonality, and the forecast is allocated to each type by its share of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions.clock import HOUR_US, floor_div
from eventweir.operators.relational import (
    union_by_name,
    summarize,
    with_scalar_subquery,
)
from eventweir.sources.scratch import materialize, materialize_and_measure

WEEK_HOURS = 168

_SAME_HOUR_WINDOW = "OVER (PARTITION BY pmod(hour, {}) ORDER BY hour ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)"
_RECENT_WEEKS_WINDOW = _SAME_HOUR_WINDOW.format(WEEK_HOURS, 8)
# Each model's hourly prediction expression. Ties go to the model listed first.
_MODELS = (
    "week_before",
    f"percentile(events, 0.5) {_RECENT_WEEKS_WINDOW}",
    f"last(usual_for_the_hour) {_SAME_HOUR_WINDOW.format(WEEK_HOURS, 1)}",
    f"week_before + percentile(events - week_before, 0.5) {_RECENT_WEEKS_WINDOW}",
)
# For capacity planning, clamp the mean forecast to 0.25-2x the historical mean, with a margin for rounding.
_PLANNING_RANGE = (0.250001, 1.999999)


def backtest_last_week(records: DataFrame) -> DataFrame:
    """Hold out the last seven days and forecast them from the preceding history.

    Returns one row per previously seen event type and holdout hour, with the `actual` count, the
    `forecast` and the `week_before` count as a baseline.
    """
    hourly = summarize(
        records,
        ["event_type", f"{floor_div('unix_micros(appended_at)', HOUR_US)} AS hour"],
        "count(*) AS events",
    )
    hourly, last_hour = materialize_and_measure(hourly, "max(hour)")
    week_start = ((last_hour or 0) // 24 + 1) * 24 - WEEK_HOURS
    actuals = hourly.where("event_type IS NOT NULL")

    join_keys = ["event_type", "hour"]
    previous_week = actuals.selectExpr(
        "event_type", f"hour + {WEEK_HOURS} AS hour", "events AS earlier"
    )
    forecasts = forecast_week(actuals.where(f"hour < {week_start}"), week_start)
    joined = forecasts.join(actuals, join_keys, "left").join(
        previous_week, join_keys, "left"
    )
    return joined.selectExpr(
        "event_type",
        f"timestamp_micros(hour * {HOUR_US}) AS hour_start",
        "coalesce(events, 0) AS actual",
        "forecast",
        "coalesce(earlier, 0) AS week_before",
    )


def forecast_week(history: DataFrame, week_start: int) -> DataFrame:
    """Forecast the week starting at hour `week_start` from rows of (`event_type`, epoch `hour`, `events`)."""
    volumes = summarize(history, ["event_type"], "sum(events) AS volume")
    shares = with_scalar_subquery(volumes, history, "sum(events)", "total_volume")
    with_totals = with_scalar_subquery(
        shares,
        materialize(_forecast_totals(history, week_start)),
        "collect_list(struct(*))",
        "week",
    )
    return with_totals.selectExpr("*", "inline(week)").selectExpr(
        "event_type", "hour", "expected * volume / total_volume AS forecast"
    )


def _forecast_totals(history: DataFrame, week_start: int) -> DataFrame:
    """Forecast the total `expected` traffic for each hour of the week. The windows only process one row per hour."""
    calendar = history.selectExpr("min(hour) AS first_hour").selectExpr(
        f"explode(sequence(first_hour, {week_start + WEEK_HOURS - 1})) AS hour",
        "0L AS events",
    )
    totals = summarize(
        union_by_name([history, calendar]),
        ["hour"],
        f"IF(hour < {week_start}, sum(events), NULL) AS events",
    )
    week_index = f"floor((hour - {week_start}) / {WEEK_HOURS})"
    features = totals.selectExpr(
        "*",
        f"last(events) {_SAME_HOUR_WINDOW.format(WEEK_HOURS, 1)} AS week_before",
        f"percentile(events, 0.5) OVER (PARTITION BY pmod(hour, 24), {week_index}) AS usual_for_the_hour",
    )
    model_exprs = ", ".join(
        f"greatest(coalesce({model}, week_before, avg(events) OVER ()), 0)"
        for model in _MODELS
    )
    predictions = features.selectExpr(
        "hour", "events", f"array({model_exprs}) AS guesses"
    )
    abs_error = f"IF({week_index} = -1, abs(guess - events), 0)"
    scored = predictions.selectExpr(
        "*", "posexplode(guesses) AS (model, guess)"
    ).selectExpr(
        "*",
        f"struct(round(sum({abs_error}) OVER (PARTITION BY model), 6) AS error, model) AS standing",
    )
    best = scored.selectExpr("*", "standing = min(standing) OVER () AS is_best").where(
        "is_best"
    )

    mean_forecast = "avg(IF(events IS NULL, guess, NULL)) OVER ()"
    lower, upper = (f"{factor} * avg(events) OVER ()" for factor in _PLANNING_RANGE)
    scaled = f"coalesce(guess * try_divide(least(greatest({mean_forecast}, {lower}), {upper}), {mean_forecast}), {lower})"
    return best.selectExpr("hour", f"round({scaled}, 9) AS expected").where(
        f"hour >= {week_start}"
    )


def holdout_errors(backtest: DataFrame) -> DataFrame:
    """Sum the absolute errors of the hourly totals, for the forecast and the previous-week baseline."""
    hourly_errors = summarize(
        backtest,
        ["hour_start"],
        "sum(forecast - actual) AS by_forecast",
        "sum(week_before - actual) AS by_repeating",
    )
    return hourly_errors.selectExpr(
        "sum(abs(by_forecast)) AS forecast_error",
        "sum(abs(by_repeating)) AS repeated_week_error",
    )
