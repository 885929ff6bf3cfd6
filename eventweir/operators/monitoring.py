"""Gateway dashboard metrics and incident statistics, built on the metric operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import SECOND_US, to_utc_date
from eventweir.functions.literals import constant
from eventweir.operators import metrics
from eventweir.operators.metrics import RATE_SECONDS, label, filter_metrics
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.scans import lowest, scan_following

ENTRYPOINT_REQUESTS = "entrypoint_requests_total"
SERVICE_REQUESTS = "service_requests_total"
HTTP_REQUESTS = "http_requests_total"
REQUEST_BYTES = "request_bytes_total"
RESPONSE_BYTES = "response_bytes_total"
DURATION_BUCKETS = "request_duration_seconds_bucket"
OPEN_CONNECTIONS = "open_connections"
SERVER_UP = "server_up"
ALERT_FIRING = "alert_firing"

# Maps each label that request rates are grouped by to its source counter.
RATE_DIMENSIONS = {
    "entrypoint": ENTRYPOINT_REQUESTS,
    "code": ENTRYPOINT_REQUESTS,
    "service": SERVICE_REQUESTS,
}


def traffic_metrics(samples: DataFrame) -> DataFrame:
    """Compute throughput, success percentage, bandwidth and mean payload size per tick."""
    increases = metrics.compute_counter_increases(
        filter_metrics(samples, ENTRYPOINT_REQUESTS, REQUEST_BYTES, RESPONSE_BYTES)
    ).selectExpr(
        "metric", "scraped_at", "increase", f"{label('code')} LIKE '2__' AS is_success"
    )
    ticks = summarize(
        metrics.explode_rate_ticks(increases),
        ["tick"],
        f"sum(increase) FILTER (WHERE metric = '{ENTRYPOINT_REQUESTS}') AS requests",
        f"sum(IF(metric = '{ENTRYPOINT_REQUESTS}' AND is_success, increase, 0)) AS successes",
        f"sum(increase) FILTER (WHERE metric = '{REQUEST_BYTES}') AS bytes_in",
        f"sum(increase) FILTER (WHERE metric = '{RESPONSE_BYTES}') AS bytes_out",
    )
    return ticks.selectExpr(
        "tick",
        f"requests / {RATE_SECONDS} AS requests_per_second",
        "try_divide(100 * successes, requests) AS success_pct",
        f"bytes_in / {RATE_SECONDS} AS bytes_in_per_second",
        f"bytes_out / {RATE_SECONDS} AS bytes_out_per_second",
        "try_divide(bytes_in, requests) AS mean_payload_bytes",
    )


def request_rates(request_increases: DataFrame) -> DataFrame:
    """Compute requests per second at each tick, separately by entry point, status code and service."""
    stack_args = ", ".join(
        f"'{name}', '{counter}', {label(name)}"
        for name, counter in RATE_DIMENSIONS.items()
    )
    unpivoted = request_increases.selectExpr(
        "metric",
        "scraped_at",
        "increase",
        f"stack({len(RATE_DIMENSIONS)}, {stack_args}) AS (dimension, counter, label_value)",
    )
    return summarize(
        metrics.explode_rate_ticks(unpivoted.where("metric = counter")),
        ["dimension", "label_value", "tick"],
        f"sum(increase) / {RATE_SECONDS} AS requests_per_second",
    )


def latency_quantiles(samples: DataFrame) -> DataFrame:
    """Compute median and tail latencies per tick, in milliseconds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    latency_seconds = metrics.histogram_quantiles(
        metrics.compute_counter_increases(filter_metrics(samples, DURATION_BUCKETS)),
        **quantiles,
    )
    return latency_seconds.selectExpr(
        "tick", *(f"{name} * 1000 AS {name}_ms" for name in quantiles)
    )


def _current_sums(samples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sum each named metric's current values per tick into the `sums` array, with null for missing metrics."""
    current = metrics.explode_valid_ticks(
        metrics.with_valid_until(filter_metrics(samples, *names))
    )
    sums = ", ".join(f"sum(value) FILTER (WHERE metric = '{name}')" for name in names)
    return summarize(current, ["tick"], f"array({sums}) AS sums")


def capacity_metrics(samples: DataFrame) -> DataFrame:
    """Open connections and healthy servers at every tick."""
    ticks = _current_sums(samples, [OPEN_CONNECTIONS, SERVER_UP])
    return ticks.selectExpr(
        "tick", "sums[0] AS open_connections", "sums[1] AS healthy_servers"
    )


def total_requests(
    samples: DataFrame,
    counter_priority: Sequence[str] = (
        ENTRYPOINT_REQUESTS,
        SERVICE_REQUESTS,
        HTTP_REQUESTS,
    ),
) -> DataFrame:
    """Return total requests per tick, from the first counter in `counter_priority` that has a current value."""
    ticks = _current_sums(samples, counter_priority).selectExpr(
        "*",
        "array_position(transform(sums, present -> present IS NOT NULL), true) - 1 AS choice",
    )
    names = constant(counter_priority, "array<string>")
    return ticks.selectExpr(
        "tick", f"{names}[choice] AS source_metric", "sums[choice] AS total_requests"
    )


def daily_kpis(*time_series: DataFrame) -> DataFrame:
    """Compute six daily KPIs from the outputs of `traffic_metrics`, `latency_quantiles` and `total_requests`."""
    return summarize(
        union_by_name(time_series),
        [f"{to_utc_date('tick')} AS day"],
        "max_by(total_requests, tick) FILTER (WHERE total_requests IS NOT NULL) AS total_requests",
        "max(requests_per_second) AS peak_rps",
        "max(p95_ms) AS peak_p95_ms",
        "avg(success_pct) AS mean_success_pct",
        "max(bytes_in_per_second) AS peak_bytes_per_second",
        "max(mean_payload_bytes) AS peak_payload_bytes",
    )


def detect_incidents(samples: DataFrame) -> DataFrame:
    """Return one incident per run of zeros in a health series, with `started_at`, `detected_at` and `restored_at`.

    `detected_at` is the time of the first alert with matching labels during the incident.
    """
    health = metrics.with_previous_value(filter_metrics(samples, SERVER_UP))
    transitions = health.where("(value = 0) != (previous_value <=> 0)").selectExpr(
        "labels", "scraped_at", "IF(value = 0, 'down', 'up') AS signal"
    )
    alerts = metrics.deduplicate_samples(filter_metrics(samples, ALERT_FIRING)).where(
        "value > 0"
    )
    scanned = scan_following(
        union_by_name(
            [
                transitions,
                alerts.selectExpr("labels", "scraped_at", "'alert' AS signal"),
            ]
        ),
        ["labels"],
        [*metrics.SCRAPE_ORDER, "int(signal = 'alert')"],
        sampled_from=filter_metrics(samples, SERVER_UP, ALERT_FIRING).selectExpr(
            "*", "'alert' AS signal"
        ),
        **{
            f"next_{name}": lowest(f"IF(signal = '{name}', scraped_at, NULL)")
            for name in ("down", "up", "alert")
        },
    )
    return scanned.where("signal = 'down'").selectExpr(
        f"{label('service')} AS service",
        f"{label('instance')} AS instance",
        "scraped_at AS started_at",
        "IF(next_alert >= next_up, NULL, next_alert) AS detected_at",
        "next_up AS restored_at",
        "next_down AS next_started_at",
    )


def recovery_times(incidents: DataFrame) -> DataFrame:
    """Compute MTTD, MTTR and MTBF per service from the output of `detect_incidents`."""

    def mean_seconds_expr(start: str, end: str) -> str:
        return f"avg(unix_micros({end}) - unix_micros({start})) / {SECOND_US}"

    return summarize(
        incidents,
        ["service"],
        "count(*) AS incidents",
        "count_if(detected_at IS NULL) AS undetected",
        "count_if(restored_at IS NULL) AS unresolved",
        f"{mean_seconds_expr('started_at', 'detected_at')} AS mttd_seconds",
        f"{mean_seconds_expr('detected_at', 'restored_at')} AS mttr_seconds",
        f"{mean_seconds_expr('started_at', 'next_started_at')} AS mtbf_seconds",
    )
