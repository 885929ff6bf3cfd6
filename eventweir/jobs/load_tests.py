"""Load test jobs: run analysis and parsing of load tool reports and container logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.config import load_config
from eventweir.operators import load_runs, log_text
from eventweir.operators.relational import without
from eventweir.sources.inputs import Inputs, read_for_parsing, read_table
from eventweir.sources.scratch import resolve_output_path
from eventweir.sources.table import Table, save


def _read_run_metrics(spark: SparkSession, data: Inputs) -> DataFrame:
    return load_runs.measure_runs(read_table(spark, data, "load_samples"))


def load_run_report(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Summarize each load test run, evaluate it against the target and write the summaries as JSON."""
    return save(
        load_runs.evaluate_runs(_read_run_metrics(spark, data)),
        f"{resolve_output_path(spark, output)}/runs",
        file_format="json",
    )


def load_threshold_checks(
    spark: SparkSession, data: Inputs, thresholds: str | None = None
) -> DataFrame:
    """Check each load test run against its scenario's limits in the `thresholds` config file."""
    return load_runs.check_thresholds(
        _read_run_metrics(spark, data),
        load_config(spark, thresholds, "load_thresholds.json"),
    )


def load_run_comparison(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare each load test run with the first and previous runs of its scenario."""
    return load_runs.compare_runs(_read_run_metrics(spark, data))


def latency_cost_model(spark: SparkSession, data: Inputs) -> DataFrame:
    """Fit a model of the latency added per concurrent user and per KiB of payload to locate the bottleneck."""
    return load_runs.fit_latency_model(read_table(spark, data, "load_samples"))


def benchmark_history(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Parse the load tool's text reports, append new ones to the history table, and return the full history."""
    history = Table(spark, f"{resolve_output_path(spark, output)}/history")
    reports = log_text.parse_reports(read_table(spark, data, "log_lines"))
    history.append(without(reports, history.read_if_present(), ["file_id"]))
    return history.read()


def container_resource_peaks(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find each container's peak CPU and memory in each profiled run."""
    return log_text.resource_peaks(read_table(spark, data, "log_lines"))


def parse_access_log_lines(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Parse JSON access log lines into a typed table and quarantine malformed lines."""
    lines = read_for_parsing(spark, data, "log_lines")
    output_path = resolve_output_path(spark, output)
    save(log_text.malformed_access_lines(lines), f"{output_path}/quarantine")
    return save(log_text.parse_access_lines(lines), f"{output_path}/access_log")
