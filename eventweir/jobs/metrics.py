"""Jobs that compute time series, dashboards and incident statistics from scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.config import load_config
from eventweir.operators import metrics, monitoring
from eventweir.plans.dashboard import evaluate_dashboard
from eventweir.session import run_concurrently
from eventweir.sources.daily_table import load_daily
from eventweir.sources.inputs import Inputs, read_table
from eventweir.sources.scratch import resolve_output_path
from eventweir.sources.table import save
from eventweir.streaming import monitors
from eventweir.streaming.runner import replay_to_sink


def _samples(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "metric_samples")


def counter_increases(spark: SparkSession, data: Inputs) -> DataFrame:
    """Convert cumulative counters to hourly increases, handling counter resets from exporter restarts."""
    return metrics.hourly_increases(_samples(spark, data))


def series_reducers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute daily summary statistics per series for chart legends."""
    return metrics.daily_series_stats(_samples(spark, data))


def label_cardinality_guard(
    spark: SparkSession, data: Inputs, limit: int = 100
) -> DataFrame:
    """Flag high-cardinality labels that inflate the number of series."""
    return metrics.label_cardinalities(_samples(spark, data), limit)


def traffic_timeline(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute throughput, success rate, bandwidth and payload size at 15-second intervals."""
    return monitoring.traffic_metrics(_samples(spark, data))


def latency_histogram_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute latency percentiles from histogram buckets at 15-second intervals."""
    return monitoring.latency_quantiles(_samples(spark, data))


def capacity_gauges(spark: SparkSession, data: Inputs) -> DataFrame:
    """Chart open connections and healthy servers every 15 seconds, bridging missed scrapes."""
    return monitoring.capacity_metrics(_samples(spark, data))


def total_requests_fallback(spark: SparkSession, data: Inputs) -> DataFrame:
    """Chart total requests from the best counter that is present at each tick."""
    return monitoring.total_requests(_samples(spark, data))


def stream_request_rates(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the samples and continuously update request rates by entry point, status code and service."""
    counters = metrics.filter_metrics(
        _samples(spark, data), *monitoring.RATE_DIMENSIONS.values()
    )
    sink = replay_to_sink(
        counters,
        "unix_micros(scraped_at)",
        output,
        monitors.live_request_rates,
        metrics.SERIES,
    )
    return load_daily(spark, sink)


def dashboard_headline_panels(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Write the dashboard's time series and aggregate them into six daily KPIs."""
    samples = _samples(spark, data)
    output_path = resolve_output_path(spark, output)
    time_series = run_concurrently(
        spark,
        lambda: save(monitoring.traffic_metrics(samples), f"{output_path}/traffic"),
        lambda: save(monitoring.latency_quantiles(samples), f"{output_path}/latency"),
        lambda: save(
            monitoring.total_requests(samples), f"{output_path}/total_requests"
        ),
    )
    return save(monitoring.daily_kpis(*time_series), f"{output_path}/headlines")


def dashboard_expression_eval(
    spark: SparkSession, data: Inputs, dashboard: str | None = None
) -> DataFrame:
    """Evaluate every panel in the `dashboard` config file over the full history. New panels need no code changes."""
    return evaluate_dashboard(
        _samples(spark, data), load_config(spark, dashboard, "dashboard.json")
    )


def incident_log(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the outages found in the health gauges with their start, detection and end times."""
    return monitoring.detect_incidents(_samples(spark, data)).drop("next_started_at")


def incident_recovery_times(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each service's mean time to detect (MTTD), to recover (MTTR) and between failures (MTBF)."""
    return monitoring.recovery_times(monitoring.detect_incidents(_samples(spark, data)))
