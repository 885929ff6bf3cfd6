"""Trace analysis that needs no span tree: context headers, summaries, busy time, journey SLOs and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventweir.functions.clock import micros_to_date
from eventweir.functions.hashing import is_in_sample, token
from eventweir.functions.literals import is_one_of, quoted
from eventweir.functions.web import first_entry, is_traceparent
from eventweir.operators.percentiles import micros_to_ms, percentiles
from eventweir.operators.relational import summarize
from eventweir.operators.scans import running_max, scan_preceding
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize

SPAN_KEY = ("trace_id", "span_id")
SPAN_END = "(start_us + duration_us)"

# The spans expected for an event from ingestion to storage, and the end-to-end deadline.
JOURNEY_STEPS = (
    "ingest",
    "parse",
    "lookup",
    "validate",
    "enrich",
    "dedup",
    "produce",
    "store",
)
JOURNEY_DEADLINE_US = 1_500_000
JOURNEY_OBJECTIVE = 0.995

_BEGAN = f"min(start_us) FILTER (WHERE span_name = '{JOURNEY_STEPS[0]}') AS began"


def trace_contexts(records: DataFrame) -> DataFrame:
    """Parse each record's first `traceparent` header and classify it as 'valid', 'malformed' or 'absent'."""
    headers = records.selectExpr(
        "partition_id",
        "record_offset",
        f"{first_entry('headers', 'traceparent')} AS header",
    )
    parsed = headers.selectExpr(
        "*",
        f"IF({is_traceparent('header.value')}, split(header.value, '-'), NULL) AS parts",
    )
    return parsed.selectExpr(
        "partition_id",
        "record_offset",
        "CASE WHEN header IS NULL THEN 'absent' WHEN parts IS NULL THEN 'malformed' ELSE 'valid' END AS state",
        *(
            f"parts[{i}] AS {name}"
            for i, name in enumerate(["version", "trace_id", "parent_id", "flags"])
        ),
        "int(conv(parts[3], 16, 10)) % 2 = 1 AS sampled",
    )


def trace_summaries(spans: DataFrame) -> DataFrame:
    """Return each trace's timing, error flag and span, service, root and orphan counts. Expects deduplicated spans."""
    references = spans.selectExpr(
        "*",
        "stack(3, 'span', span_id, true, 'span', parent_id, false, 'service', service, false) AS (kind, name, is_own)",
    )
    reference_stats = summarize(
        references,
        ["trace_id", "kind", "name"],
        "count(*) AS mentions",
        "bool_or(is_own) AS is_span",
        "min(start_us) AS first_start",
        f"max({SPAN_END}) AS last_end",
        "bool_or(is_error IS TRUE) AS has_error",
    )
    return summarize(
        reference_stats,
        ["trace_id"],
        "count_if(is_span) AS span_count",
        "count_if(kind = 'service' AND name IS NOT NULL) AS service_count",
        "min(first_start) AS start_us",
        "max(last_end) - min(first_start) AS duration_us",
        "bool_or(has_error) AS has_error",
        "sum(IF(kind = 'span' AND name IS NULL, mentions, 0)) AS root_count",
        "sum(IF(kind = 'span' AND name IS NOT NULL AND NOT is_span, mentions, 0)) AS orphan_count",
    )


def service_breakdown(spans: DataFrame) -> DataFrame:
    """Compute each service's start offset and busy time per trace, counting overlapping intervals once."""
    keys = ["trace_id", "service"]
    normalized = spans.selectExpr(
        *SPAN_KEY,
        "coalesce(service, '') AS service",
        "start_us",
        "duration_us",
        "is_error",
    )
    scanned = scan_preceding(
        normalized.distinct(),
        keys,
        ["start_us", "xxhash64(span_id)"],
        sampled_from=normalized,
        covered_until=running_max(SPAN_END),
    )
    service_stats = summarize(
        scanned,
        keys,
        "count(*) AS spans",
        "count_if(is_error) AS errors",
        "min(start_us) AS joined",
        f"max({SPAN_END}) AS finished",
        f"sum(greatest({SPAN_END} - greatest(start_us, covered_until), 0)) AS busy_us",
    )
    return service_stats.selectExpr(
        *keys,
        "spans",
        "errors",
        "joined - min(joined) OVER (PARTITION BY trace_id) AS offset_us",
        "finished - joined AS elapsed_us",
        "busy_us",
    )


def journey_outcomes(
    spans: DataFrame, deadline_us: int = JOURNEY_DEADLINE_US
) -> DataFrame:
    """Compute the daily fraction of ingested events that complete every step without error within the deadline."""
    traces = summarize(
        spans.where(is_one_of("span_name", JOURNEY_STEPS)),
        ["trace_id"],
        _BEGAN,
        f"max({SPAN_END}) AS ended",
        "bool_or(is_error IS TRUE) AS failed",
        " AND ".join(f"bool_or(span_name = '{step}')" for step in JOURNEY_STEPS)
        + " AS complete",
    )
    daily_counts = summarize(
        traces.where("began IS NOT NULL"),
        [f"{micros_to_date('began')} AS day"],
        "count(*) AS journeys",
        f"count_if(complete AND NOT failed AND ended - began <= {deadline_us}) AS successes",
    )
    return daily_counts.selectExpr(
        "*",
        "successes / journeys AS success_ratio",
        f"successes >= {JOURNEY_OBJECTIVE}BD * journeys AS meets_slo",
    )


def stage_latencies(
    spans: DataFrame, stages: Sequence[str] = ("aggregate", "store")
) -> DataFrame:
    """Compute daily latency percentiles from ingestion to the first successful completion of each stage."""
    traces = summarize(
        spans.where(is_one_of("span_name", [JOURNEY_STEPS[0], *stages])),
        ["trace_id"],
        _BEGAN,
        *(
            f"min({SPAN_END}) FILTER (WHERE span_name = {quoted(stage)} AND is_error IS NOT TRUE) AS end_{i}"
            for i, stage in enumerate(stages)
        ),
    )
    stack_args = ", ".join(
        f"{quoted(stage)}, end_{i} - began" for i, stage in enumerate(stages)
    )
    latencies = traces.selectExpr(
        f"{micros_to_date('began')} AS day",
        f"stack({len(stages)}, {stack_args}) AS (stage, latency_us)",
    )
    keys = ["day", "stage"]
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "max": 1}
    return percentiles(
        materialize(latencies), keys, "latency_us", **quantiles
    ).selectExpr(
        *keys,
        "group_size AS traces",
        *(f"{micros_to_ms(name)} AS {name}_ms" for name in quantiles),
    )


def tail_sample(
    spans: DataFrame,
    slow_threshold_us: int = JOURNEY_DEADLINE_US,
    baseline_percent: int = 5,
) -> DataFrame:
    """Return all spans of traces that failed, were slow or are in a deterministic baseline sample, with a `reason`."""
    sampling_decisions = summarize(
        spans,
        ["trace_id"],
        f"""CASE WHEN bool_or(is_error) THEN 'error' WHEN max({SPAN_END}) - min(start_us) > {slow_threshold_us} THEN 'slow'
            WHEN {is_in_sample(token("trace_id"), baseline_percent)} THEN 'baseline' END AS reason""",
    )
    return attach(
        spans, sampling_decisions.where("reason IS NOT NULL"), ["trace_id"], "inner"
    ).distinct()
