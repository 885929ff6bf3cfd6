"""Distributed tracing jobs: trace assembly, latency analysis, sampling and the service call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import service_graph, span_trees, traces
from eventweir.sources.inputs import Inputs, read_table
from eventweir.sources.scratch import resolve_output_path
from eventweir.sources.table import save
from eventweir.streaming import monitors
from eventweir.streaming.runner import replay_to_sink


def _spans(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_table(spark, data, "trace_spans")


def extract_trace_context(spark: SparkSession, data: Inputs) -> DataFrame:
    """Extract each topic record's trace context and classify it as valid, malformed or absent."""
    return traces.trace_contexts(read_table(spark, data, "topic_records"))


def stream_trace_store(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the spans into a trace store and return a summary of each trace."""
    sink = replay_to_sink(
        _spans(spark, data), "start_us", output, monitors.trace_collector
    )
    return monitors.TraceStore(spark, sink).summaries()


def trace_waterfall(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build span trees and compute each span's depth and time offset for a waterfall view."""
    return span_trees.build_waterfall(_spans(spark, data))


def trace_critical_path(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find each trace's critical path: the call chain leading to the work that finishes last."""
    return span_trees.critical_paths(_spans(spark, data))


def trace_service_breakdown(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each service's start time and busy duration within each trace."""
    return traces.service_breakdown(_spans(spark, data))


def journey_success(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the daily share of events delivered from ingestion to storage intact and on time."""
    return traces.journey_outcomes(_spans(spark, data))


def end_to_end_latency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report daily percentiles of the latency until an event is counted and until it is stored."""
    return traces.stage_latencies(_spans(spark, data))


def tail_sample_traces(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    baseline_percent: int = 5,
) -> DataFrame:
    """Keep all spans of failed or slow traces, plus a deterministic sample of the remaining traces."""
    sampled_spans = traces.tail_sample(
        _spans(spark, data), baseline_percent=baseline_percent
    )
    return save(sampled_spans, f"{resolve_output_path(spark, output)}/spans").select(
        *traces.SPAN_KEY, "reason"
    )


def service_call_graph(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the service call graph with call count, error and latency statistics per edge."""
    return service_graph.call_statistics(_spans(spark, data))


def service_migration_order(spark: SparkSession, data: Inputs) -> DataFrame:
    """Order services for migration starting from the leaves of the call graph, and flag circular dependencies."""
    return service_graph.migration_order(_spans(spark, data))
