"""Jobs that compute service level and latency metrics from the gateway access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import reliability
from eventweir.operators.reliability import AVAILABILITY_OBJECTIVE
from eventweir.sources.inputs import Inputs, read_table


def _read_access_logs(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "access_logs")


def service_level_indicators(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each service's monthly availability and latency against its SLOs."""
    return reliability.monthly_slis(_read_access_logs(spark, data))


def rolling_error_budget(
    spark: SparkSession,
    data: Inputs,
    objective: float = AVAILABILITY_OBJECTIVE,
    days: int = 30,
) -> DataFrame:
    """Track each service's error budget consumption over a rolling window."""
    return reliability.error_budgets(_read_access_logs(spark, data), objective, days)


def burn_rate_alerts(
    spark: SparkSession, data: Inputs, objective: float = AVAILABILITY_OBJECTIVE
) -> DataFrame:
    """Emit an alert for each minute in which both the short- and long-window burn rates exceed the threshold."""
    return reliability.burn_rates(_read_access_logs(spark, data), objective)


def apdex_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each service's daily Apdex score from its response times."""
    return reliability.apdex(_read_access_logs(spark, data))


def endpoint_golden_signals(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each endpoint's daily request rate, errors and latency percentiles."""
    return reliability.golden_signals(_read_access_logs(spark, data))


def approx_latency_percentiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate each service's latency percentiles by day and overall in a single pass."""
    return reliability.estimate_latencies(_read_access_logs(spark, data))


def latency_exemplars(spark: SparkSession, data: Inputs) -> DataFrame:
    """Select one exemplar trace per high-latency bucket, so that charts can link to traces."""
    return reliability.exemplars(_read_access_logs(spark, data))
