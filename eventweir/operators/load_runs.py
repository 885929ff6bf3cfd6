"""Load test analysis: run summaries, threshold checks, comparisons and a latency regression model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import SECOND_US
from eventweir.functions.literals import constant, quoted
from eventweir.operators.percentiles import micros_to_ms, percentiles
from eventweir.operators.relational import summarize
from eventweir.operators.scans import lowest, scan_preceding, previous
from eventweir.sources.scratch import materialize

# Run targets: requests per second, total requests, and an exclusive upper bound on the error rate.
TARGET_RATE = 167
TARGET_REQUESTS = 10_000
MAX_ERROR_RATE = 0.01

RUN_KEY = ["run_id", "scenario"]
COMPARED_METRICS = ("requests_per_second", "error_rate", "mean_ms", "p95_ms")

_SUCCEEDED = "status_code BETWEEN 200 AND 399"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
# Relative tolerance for floating-point rounding error.
_EPSILON = 1e-12


def measure_runs(samples: DataFrame) -> DataFrame:
    """Compute throughput, error and latency metrics for each run."""
    elapsed_seconds = (
        f"(unix_micros(max(sent_at)) - unix_micros(min(sent_at))) / {SECOND_US}"
    )
    totals = summarize(
        samples,
        RUN_KEY,
        "min(sent_at) AS started_at",
        "count(*) AS requests",
        "count_if(status_code IN (200, 202)) AS succeeded",
        "count_if(status_code = 429) AS rate_limited",
        "count_if(status_code = 503) AS unavailable",
        f"count_if(NOT {_SUCCEEDED}) / count(*) AS error_rate",
        f"try_divide(count(*), {elapsed_seconds}) AS requests_per_second",
        "avg(duration_us) / 1000 AS mean_ms",
        "min(duration_us) / 1000 AS min_ms",
        "max(duration_us) / 1000 AS max_ms",
    )
    return totals.join(
        percentiles(samples, RUN_KEY, "duration_us", **_QUANTILES), RUN_KEY, "left"
    ).selectExpr(
        *totals.columns, *(f"{micros_to_ms(name)} AS {name}_ms" for name in _QUANTILES)
    )


def evaluate_runs(
    runs: DataFrame,
    target_rate: float = TARGET_RATE,
    target_requests: int = TARGET_REQUESTS,
) -> DataFrame:
    """Report each run's metrics with its percentage of the target rate and a pass/fail verdict."""
    return runs.selectExpr(
        *RUN_KEY,
        "requests",
        "succeeded",
        "rate_limited",
        "unavailable",
        "error_rate",
        "requests_per_second",
        f"100 * requests_per_second / {target_rate} AS pct_of_target",
        "mean_ms",
        "min_ms",
        *(f"{name}_ms" for name in _QUANTILES),
        "max_ms",
        f"IF(requests >= {target_requests} AND error_rate < {MAX_ERROR_RATE}, 'PASS', 'FAIL') AS verdict",
    )


def check_thresholds(runs: DataFrame, thresholds: Mapping) -> DataFrame:
    """Return one result per run and threshold. `thresholds` holds upper bounds under `scenarios` and `default`."""
    per_scenario = thresholds.get("scenarios", {})
    default = thresholds.get("default", {})
    metric_names = sorted(
        {metric for bounds in [default, *per_scenario.values()] for metric in bounds}
    )
    if unknown := set(metric_names) - set(runs.columns):
        raise ValueError(f"load runs have no metric {', '.join(sorted(unknown))}")
    scenario_bounds = (
        f"{constant(per_scenario, 'map<string,map<string,double>>')}[scenario]"
    )
    observed = f"map({', '.join(f'{quoted(metric)}, double({metric})' for metric in metric_names)})[metric]"
    bounds = runs.selectExpr(
        "*",
        f"explode(coalesce({scenario_bounds}, {constant(default, 'map<string,double>')})) AS (metric, bound)",
    )
    return bounds.selectExpr(
        *RUN_KEY,
        "metric",
        f"{observed} AS observed",
        "bound",
        f"({observed} < bound) IS TRUE AS passed",
    )


def compare_runs(
    runs: DataFrame, metric_names: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Compute each metric's percentage change from the scenario's first run and from its previous run."""
    order = ["unix_micros(started_at)", "run_id"]
    run_metrics = materialize(
        runs.selectExpr(
            *RUN_KEY, "started_at", f"array({', '.join(metric_names)}) AS figures"
        )
    )
    scans = {
        "earliest": lowest("struct(started_at, run_id, figures)"),
        "before": previous("figures"),
    }
    scanned = scan_preceding(run_metrics, ["scenario"], order, **scans)

    def pct_change_expr(base: str) -> str:
        return f"try_divide(100 * (figures[n] - {base}[n]), {base}[n])"

    return scanned.selectExpr(
        "*", f"posexplode({constant(metric_names, 'array<string>')}) AS (n, metric)"
    ).selectExpr(
        *RUN_KEY,
        "metric",
        "figures[n] AS observed",
        f"{pct_change_expr('coalesce(earliest.figures, figures)')} AS baseline_change_pct",
        f"{pct_change_expr('before')} AS previous_change_pct",
    )


def fit_latency_model(samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency on concurrency and payload size for each scenario.

    Means and covariances are aggregated in one pass, and the two normal equations are solved in closed form.
    If the features are constant or collinear, there is no unique solution and the coefficients are null.
    """
    training = samples.where(
        f"{_SUCCEEDED} AND duration_us IS NOT NULL AND virtual_users IS NOT NULL"
    ).selectExpr(
        "scenario",
        "double(virtual_users) AS users",
        "bytes_sent / 1024 AS kib",
        "duration_us / 1000 AS ms",
    )
    pairs = [
        ("users", "users"),
        ("users", "kib"),
        ("kib", "kib"),
        ("users", "ms"),
        ("kib", "ms"),
        ("ms", "ms"),
    ]
    moments = summarize(
        training,
        ["scenario"],
        "count(*) AS samples",
        *(f"avg({name}) AS mean_{name}" for name in ("users", "kib", "ms")),
        *(f"covar_pop({x}, {y}) AS {x}_{y}" for x, y in pairs),
    )
    determinant = "(users_users * kib_kib - users_kib * users_kib)"
    divisor = (
        f"IF({determinant} > {_EPSILON} * users_users * kib_kib, {determinant}, NULL)"
    )
    slopes = moments.selectExpr(
        "*",
        f"(users_ms * kib_kib - kib_ms * users_kib) / {divisor} AS ms_per_user",
        f"(kib_ms * users_users - users_ms * users_kib) / {divisor} AS ms_per_kib",
    )
    residual_variance = "(ms_ms - ms_per_user * users_ms - ms_per_kib * kib_ms)"
    return slopes.selectExpr(
        "scenario",
        "samples",
        "mean_ms - ms_per_user * mean_users - ms_per_kib * mean_kib AS base_ms",
        "ms_per_user",
        "ms_per_kib",
        f"IF({residual_variance} < {_EPSILON} * ms_ms, 0, sqrt({residual_variance})) AS rmse_ms",
    )
