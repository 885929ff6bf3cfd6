"""Rollout checks for a service migration: baseline capture, monitoring, shadow testing and canary promotion.

Error rates are compared by cross-multiplication and percentiles as decimals, so rounding never
pushes a metric that is exactly at a threshold over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import DAY_SECONDS, SECOND_US, to_utc_date
from eventweir.operators.gateway import ROLLOUT_STAGES
from eventweir.operators.percentiles import micros_to_ms, percentiles
from eventweir.operators.relational import summarize, with_scalar_subquery
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize

BASELINE_DAYS = 7
# Maximum allowed regression from a service's baseline.
ERROR_POINTS_ALLOWED = 0.5
P95_FACTOR_ALLOWED = 1.3
P99_FACTOR_ALLOWED = 1.5
# Maximum allowed deviation of a shadow from its primary.
SHADOW_ERROR_POINTS = 1
SHADOW_P99_SHARE = 0.2
# Consecutive clean days required for promotion to each rollout stage after the first.
CLEAN_DAYS_PER_STAGE = (1, 1, 2, 2)

_OUTCOME_COUNTS = ("count(*) AS requests", "count_if(status_code >= 500) AS errors")
_CONNECTION_ERROR_COUNTS = (
    "count_if(network_error = 'refused') AS refused",
    "count_if(network_error IN ('refused', 'tls')) AS connection_failures",
)
_METRICS_STRUCT = "struct(requests, errors, refused, connection_failures, p95, p99)"


def _error_pct(metrics_col: str) -> str:
    return f"100 * {metrics_col}.errors / {metrics_col}.requests"


def _errors_within(live_col: str, baseline_col: str, tolerance_points: float) -> str:
    return f"""100BD * {live_col}.errors * {baseline_col}.requests
        <= (100BD * {baseline_col}.errors + {tolerance_points}BD * {baseline_col}.requests) * {live_col}.requests"""


_CHECKS = {
    "errors_ok": _errors_within("live", "base", ERROR_POINTS_ALLOWED),
    "p95_ok": f"live.p95 <= {P95_FACTOR_ALLOWED}BD * base.p95",
    "p99_ok": f"live.p99 <= {P99_FACTOR_ALLOWED}BD * base.p99",
}


def _with_day_and_age(logs: DataFrame) -> DataFrame:
    """Return routed requests with their `day` and its `age` in days since the start of the log."""
    requests = with_scalar_subquery(
        logs.where("service IS NOT NULL"),
        logs,
        to_utc_date("min(started_at)"),
        "first_day",
    )
    day_expr = to_utc_date("started_at")
    return requests.selectExpr(
        "*", f"{day_expr} AS day", f"datediff({day_expr}, first_day) AS age"
    )


def _aggregate_metrics(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate counts and tail latencies per key into the struct column `figures`."""
    latencies = percentiles(requests, keys, "duration_us", p95=0.95, p99=0.99)
    metrics = summarize(
        requests, keys, *_OUTCOME_COUNTS, *_CONNECTION_ERROR_COUNTS
    ).join(latencies, list(keys), "left")
    return materialize(metrics.selectExpr(*keys, f"{_METRICS_STRUCT} AS figures"))


def _baseline_and_daily_metrics(
    logs: DataFrame, watched: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Return per-service metrics for the baseline week (`base`) and each later day (`live`).

    The SQL predicate `watched` filters only the requests after the baseline week.
    """
    requests = _with_day_and_age(logs).where(f"age < {BASELINE_DAYS} OR {watched}")
    labelled = requests.selectExpr(
        "*",
        f"age < {BASELINE_DAYS} AS in_baseline",
        f"IF(age < {BASELINE_DAYS}, first_day, day) AS period",
    )
    metrics = _aggregate_metrics(labelled, ["service", "in_baseline", "period"])
    return (
        metrics.where("in_baseline").selectExpr("service", "figures AS base"),
        metrics.where("NOT in_baseline").selectExpr(
            "service", "period AS day", "figures AS live"
        ),
    )


def weekly_snapshots(logs: DataFrame) -> DataFrame:
    """Compute error rate, latency and load per service and seven-day period.

    Periods are counted from the start of the log, and the first is flagged `is_baseline`.
    """
    keys = ["service", "period_start", "is_baseline"]
    period_seconds = BASELINE_DAYS * DAY_SECONDS
    requests = _with_day_and_age(logs).selectExpr(
        "*",
        f"date_sub(day, age % {BASELINE_DAYS}) AS period_start",
        f"age < {BASELINE_DAYS} AS is_baseline",
    )
    per_second_metrics = summarize(
        requests,
        [*keys, "unix_seconds(started_at)"],
        *_OUTCOME_COUNTS,
        "sum(double(duration_us)) AS busy_us",
    )
    load_metrics = summarize(
        per_second_metrics,
        keys,
        "100 * sum(errors) / sum(requests) AS error_rate_pct",
        f"sum(requests) / {period_seconds} AS rps_avg",
        "max(requests) AS rps_peak",
        f"coalesce(sum(busy_us), 0) / {period_seconds * SECOND_US} AS connection_count_avg",
    )
    latencies = percentiles(requests, keys, "duration_us", p50=0.5, p95=0.95, p99=0.99)
    return load_metrics.join(latencies, keys, "left").selectExpr(
        *keys,
        "error_rate_pct",
        *(f"{micros_to_ms(name)} AS {name}_ms" for name in ("p50", "p95", "p99")),
        "rps_avg",
        "rps_peak",
        "connection_count_avg",
    )


def compare_to_baseline(logs: DataFrame) -> DataFrame:
    """Compare each service's daily metrics to its baseline.

    The verdict is 'rollback' if any connection was refused, otherwise 'go', 'stop' or 'unknown'.
    """
    baselines, daily_metrics = _baseline_and_daily_metrics(logs)
    check_results = daily_metrics.join(baselines, "service", "left").selectExpr(
        "service",
        "day",
        f"{_error_pct('live')} AS error_rate_pct",
        f"{micros_to_ms('live.p95')} AS p95_ms",
        f"{micros_to_ms('live.p99')} AS p99_ms",
        *(f"{check} AS {name}" for name, check in _CHECKS.items()),
        "live.refused",
    )
    all_ok = " AND ".join(_CHECKS)
    return check_results.selectExpr(
        "*",
        f"""CASE WHEN refused > 0 THEN 'rollback' WHEN {all_ok} THEN 'go' WHEN NOT ({all_ok}) THEN 'stop'
            ELSE 'unknown' END AS verdict""",
    )


def _primary_service_expr(suffix: str) -> str:
    return f"left(service, length(service) - {len(suffix)})"


def compare_shadow_to_primary(
    logs: DataFrame, suffix: str = "-shadow", window_days: int = 2
) -> DataFrame:
    """Compare each shadow to its primary over a rolling window, for every day the shadow had traffic."""
    shadow_days = logs.where(f"endswith(service, '{suffix}')").selectExpr(
        "service AS shadow_name",
        f"{_primary_service_expr(suffix)} AS service",
        f"{to_utc_date('started_at')} AS day",
    )
    evaluation_days = materialize(shadow_days.distinct())

    required_keys = evaluation_days.selectExpr(
        "explode(array(service, shadow_name)) AS service", "day"
    )
    windowed_logs = logs.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS days_later"
    ).selectExpr("*", f"date_add({to_utc_date('started_at')}, days_later) AS day")
    metrics = _aggregate_metrics(
        attach(windowed_logs, required_keys, ["service", "day"], "left_semi"),
        ["service", "day"],
    )

    shadow_metrics = metrics.selectExpr(
        "service AS shadow_name", "day", "figures AS shadow"
    )
    primary_metrics = metrics.selectExpr("service", "day", "figures AS base")
    joined = evaluation_days.join(shadow_metrics, ["shadow_name", "day"]).join(
        primary_metrics, ["service", "day"], "left"
    )
    return joined.selectExpr(
        "service",
        "day",
        f"{_error_pct('base')} AS primary_error_pct",
        f"{_error_pct('shadow')} AS shadow_error_pct",
        f"{micros_to_ms('base.p99')} AS primary_p99_ms",
        f"{micros_to_ms('shadow.p99')} AS shadow_p99_ms",
        "shadow.connection_failures",
        f"""({_errors_within("shadow", "base", SHADOW_ERROR_POINTS)}
            AND {_errors_within("base", "shadow", SHADOW_ERROR_POINTS)}
            AND abs(shadow.p99 - base.p99) <= {SHADOW_P99_SHARE}BD * base.p99
            AND shadow.connection_failures = 0) IS TRUE AS passed""",
    )


def evaluate_canary_stages(logs: DataFrame, suffix: str = "-canary") -> DataFrame:
    """Return whether all checks passed (`clean`) and the rollout percentage per canary and post-baseline day."""
    is_canary = f"endswith(service, '{suffix}')"
    baselines, daily_metrics = _baseline_and_daily_metrics(logs, watched=is_canary)
    canaries = (
        baselines.select("service")
        .union(daily_metrics.select("service"))
        .where(is_canary)
    )
    date_range_expr = (
        f"sequence({to_utc_date('min(started_at)')}, {to_utc_date('max(started_at)')})"
    )
    date_spine = with_scalar_subquery(
        canaries.distinct(), logs, date_range_expr, "days"
    ).selectExpr(
        "service",
        f"{_primary_service_expr(suffix)} AS primary_name",
        "posexplode(days) AS (age, day)",
    )
    daily_results = (
        date_spine.where(f"age >= {BASELINE_DAYS}")
        .join(daily_metrics, ["service", "day"], "left")
        .join(
            baselines.withColumnRenamed("service", "primary_name"),
            "primary_name",
            "left",
        )
        .selectExpr(
            "service",
            "day",
            f"({' AND '.join(_CHECKS.values())} AND live.refused = 0) IS TRUE AS clean",
        )
    )
    return with_rollout_percentage(daily_results)


def with_rollout_percentage(daily_results: DataFrame) -> DataFrame:
    """Add the rollout percentage, `earned_pct`, to each service's consecutive daily results.

    A service is promoted once it completes the required streak of clean days, all after it reached
    the previous stage. A failed day resets the streak but not the stage.
    """
    running_window = "OVER (PARTITION BY service ORDER BY day)"
    progress = daily_results.selectExpr(
        "*",
        f"max(IF(clean, NULL, day)) {running_window} AS last_unclean",
        f"date_sub(min(day) {running_window}, 1) AS reached",
        f"{ROLLOUT_STAGES[0]} AS earned_pct",
    )
    for stage_pct, required_days in zip(
        ROLLOUT_STAGES[1:], CLEAN_DAYS_PER_STAGE, strict=True
    ):
        can_promote = f"reached IS NOT NULL AND datediff(day, greatest(reached, last_unclean)) >= {required_days}"
        promotion_day = f"min(IF({can_promote}, day, NULL)) {running_window}"
        progress = progress.selectExpr(
            *daily_results.columns,
            "last_unclean",
            f"{promotion_day} AS reached",
            f"IF({promotion_day} IS NULL, earned_pct, {stage_pct}) AS earned_pct",
        )
    return progress.selectExpr(*daily_results.columns, "earned_pct")
