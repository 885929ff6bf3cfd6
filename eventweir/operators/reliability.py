"""SLIs, error budgets and latency metrics from the access log.

A request is good with a 2xx status and bad with 500 or more. Other statuses are attributed to the
client and excluded from SLOs. SLOs are compared as decimals, so boundary cases are exact.
Rolling metrics are computed over per-minute or per-day aggregates, never over individual requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions.clock import (
    DAY_SECONDS,
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    floor_div,
    period_start,
    to_utc_date,
)
from eventweir.functions.web import endpoint
from eventweir.operators.percentiles import micros_to_ms, percentiles
from eventweir.operators.relational import summarize

# Service level targets, the latency threshold for a fast response, and the minutes in an average month.
AVAILABILITY_OBJECTIVE = 0.999
AVAILABILITY_SLA = 0.995
LATENCY_OBJECTIVE = 0.99
APDEX_TARGET = 0.95
LATENCY_THRESHOLD_US = 200_000
MINUTES_PER_MONTH = 43_830
MAX_NINES = 5

# Burn rate windows in minutes, and alert rules as (severity, short window, long window, burn rate threshold).
BURN_WINDOWS = {"5m": 5, "30m": 30, "1h": 60, "6h": 360}
BURN_ALERTS = (("P1", "5m", "1h", 14.4), ("P2", "30m", "6h", 6))
# Upper bounds, in seconds, of the latency buckets that get an exemplar.
SLOW_BUCKETS = ("0.3", "1.2", "5")


def _count_outcomes(logs: DataFrame, period_expr: str) -> DataFrame:
    """Count the `valid`, `bad` and `fast` requests per service and period."""
    return summarize(
        logs.where(
            "service IS NOT NULL AND (status_code BETWEEN 200 AND 299 OR status_code >= 500)"
        ),
        ["service", period_expr],
        "count(*) AS valid",
        "count_if(status_code >= 500) AS bad",
        f"count_if(status_code < 300 AND duration_us < {LATENCY_THRESHOLD_US}) AS fast",
    )


def monthly_slis(logs: DataFrame) -> DataFrame:
    """Compute availability and latency SLIs, number of nines and SLO/SLA compliance per service and month."""
    nines_expr = " + ".join(
        f"int(bad <= valid div {10**n})" for n in range(1, MAX_NINES + 1)
    )
    return _count_outcomes(
        logs, f"trunc({to_utc_date('started_at')}, 'month') AS month_start"
    ).selectExpr(
        "service",
        "month_start",
        "valid AS valid_requests",
        "(valid - bad) / valid AS availability",
        "fast / valid AS latency_sli",
        f"{nines_expr} AS nines",
        f"{MINUTES_PER_MONTH} / pow(10, {nines_expr}) AS allowed_downtime_minutes",
        f"valid - bad >= {AVAILABILITY_OBJECTIVE}BD * valid AS meets_slo",
        f"valid - bad >= {AVAILABILITY_SLA}BD * valid AS meets_sla",
        f"fast >= {LATENCY_OBJECTIVE}BD * valid AS meets_latency_slo",
    )


def error_budgets(
    logs: DataFrame, objective: float = AVAILABILITY_OBJECTIVE, window_days: int = 30
) -> DataFrame:
    """Compute error budget consumption over a rolling window for each service and day with traffic."""
    error_budget = f"(1 - {objective}BD)"
    rolling_window = (
        f"OVER (PARTITION BY service ORDER BY day RANGE {window_days - 1} PRECEDING)"
    )
    rolling_counts = _count_outcomes(
        logs, f"{to_utc_date('started_at')} AS day"
    ).selectExpr(
        "service",
        "day",
        f"sum(valid) {rolling_window} AS valid_requests",
        f"sum(bad) {rolling_window} AS bad_requests",
    )
    return rolling_counts.selectExpr(
        "*",
        "(valid_requests - bad_requests) / valid_requests AS availability",
        f"bad_requests / valid_requests / double({error_budget}) AS budget_consumed",
        f"bad_requests / valid_requests * {window_days * 24 * 60} AS minutes_consumed",
        f"bad_requests <= {error_budget} * valid_requests AS meets_slo",
    )


def burn_rates(logs: DataFrame, objective: float = AVAILABILITY_OBJECTIVE) -> DataFrame:
    """Compute each window's error budget burn rate and the alert `severity` per service and minute."""
    error_budget = f"(1 - {objective}BD)"
    minute_counts = _count_outcomes(
        logs, f"{floor_div('unix_micros(started_at)', MINUTE_US)} AS minute"
    )
    rolling_counts = minute_counts.selectExpr(
        "service",
        f"timestamp_micros(minute * {MINUTE_US}) AS minute_start",
        *(
            f"sum({outcome}) OVER (PARTITION BY service ORDER BY minute RANGE {minutes - 1} PRECEDING) AS {outcome}_{window}"
            for window, minutes in BURN_WINDOWS.items()
            for outcome in ("bad", "valid")
        ),
    )
    alert_cases = " ".join(
        f"""WHEN bad_{short_window} > {threshold}BD * {error_budget} * valid_{short_window}
            AND bad_{long_window} > {threshold}BD * {error_budget} * valid_{long_window} THEN '{severity}'"""
        for severity, short_window, long_window, threshold in BURN_ALERTS
    )
    return rolling_counts.selectExpr(
        "service",
        "minute_start",
        *(
            f"bad_{window} / valid_{window} / double({error_budget}) AS burn_{window}"
            for window in BURN_WINDOWS
        ),
        f"CASE {alert_cases} ELSE 'none' END AS severity",
    )


def apdex(logs: DataFrame, threshold_us: int = LATENCY_THRESHOLD_US) -> DataFrame:
    """Compute each service's daily Apdex score. Responses taking one to four times the threshold count half."""
    zone_counts = summarize(
        logs.where("service IS NOT NULL AND duration_us IS NOT NULL"),
        ["service", f"{to_utc_date('started_at')} AS day"],
        f"count_if(duration_us < {threshold_us}) AS satisfied",
        f"count_if(duration_us BETWEEN {threshold_us} AND {4 * threshold_us}) AS tolerating",
        f"count_if(duration_us > {4 * threshold_us}) AS frustrated",
    )
    total_responses = "(satisfied + tolerating + frustrated)"
    return zone_counts.selectExpr(
        "*",
        f"(satisfied + tolerating / 2) / {total_responses} AS apdex",
        f"2 * satisfied + tolerating >= 2 * {APDEX_TARGET}BD * {total_responses} AS meets_target",
    )


def golden_signals(logs: DataFrame) -> DataFrame:
    """Compute the daily request rate, error counts and exact latency percentiles per endpoint."""
    keys = ["service", "endpoint", "day"]
    requests = logs.selectExpr(
        "coalesce(service, '') AS service",
        f"{endpoint('request_path')} AS endpoint",
        f"{to_utc_date('started_at')} AS day",
        "status_code",
        "duration_us",
    )
    traffic = summarize(
        requests,
        keys,
        "count(*) AS requests",
        f"count(*) / {DAY_SECONDS} AS requests_per_second",
        "count_if(status_code BETWEEN 400 AND 499) AS client_errors",
        "count_if(status_code BETWEEN 500 AND 599) AS server_errors",
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    return traffic.join(
        percentiles(requests, keys, "duration_us", **quantiles), keys, "left"
    ).selectExpr(
        *traffic.columns, *(f"{micros_to_ms(name)} AS {name}_ms" for name in quantiles)
    )


def estimate_latencies(logs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate latency percentiles per service, by day and for 'all' days, in one pass with mergeable sketches."""
    durations = logs.where(
        "service IS NOT NULL AND duration_us IS NOT NULL"
    ).selectExpr(
        "service",
        f"explode(array({to_utc_date('started_at')}, NULL)) AS day",
        "duration_us",
    )
    approx_percentiles = summarize(
        durations,
        ["service", "day"],
        "count(*) AS requests",
        f"percentile_approx(duration_us, array(0.5, 0.95, 0.99), {round(1 / rank_error)}) AS estimates",
    )
    return approx_percentiles.selectExpr(
        "service",
        "coalesce(string(day), 'all') AS period",
        "requests",
        "estimates[0] AS p50_us",
        "estimates[1] AS p95_us",
        "estimates[2] AS p99_us",
    )


def exemplars(logs: DataFrame) -> DataFrame:
    """Return the request count and slowest traced request per service, hour and slow latency bucket."""
    bucket_cases = " ".join(
        f"WHEN duration_us <= bigint({bound} * {SECOND_US}) THEN '{bound}'"
        for bound in SLOW_BUCKETS
    )
    bucket_stats = summarize(
        logs.where(f"service IS NOT NULL AND duration_us > {LATENCY_THRESHOLD_US}"),
        [
            "service",
            f"{period_start('started_at', HOUR_US)} AS hour_start",
            f"CASE {bucket_cases} ELSE '+Inf' END AS bucket",
        ],
        "count(*) AS requests",
        "max(struct(duration_us, ~log_id, trace_id)) FILTER (WHERE trace_id IS NOT NULL) AS slowest",
    )
    return bucket_stats.selectExpr(
        "service",
        "hour_start",
        "bucket",
        "requests",
        "slowest.trace_id",
        "slowest.duration_us",
    )
