"""Span tree analysis: the waterfall view and the critical path.

Normal-sized traces are hashed into task-sized buckets and processed by vectorized kernels after one
shuffle. Traces that are too large for one task fall back to joins, which give the same result.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from eventweir.operators import kernels
from eventweir.operators.chains import find_roots, traverse_chains
from eventweir.operators.relational import first_per_key, union_by_name, summarize
from eventweir.operators.skew import attach, rows_per_task, split_oversized
from eventweir.operators.traces import SPAN_END, SPAN_KEY
from eventweir.sources.scratch import materialize

_WATERFALL = """trace_id STRING, span_id STRING, service STRING, span_name STRING, state STRING, top_span_id STRING,
    depth INT, parent_service STRING, offset_us BIGINT, duration_us BIGINT"""
_CRITICAL_PATH = (
    "trace_id STRING, step INT, span_id STRING, service STRING, lead_us BIGINT"
)
_BUCKETS_PER_TASK = 32


def build_waterfall(spans: DataFrame) -> DataFrame:
    """Return each distinct span with its depth, offset in the trace and state: 'rooted', 'orphaned' or 'cyclic'."""
    return _apply_per_trace(
        spans.drop("is_error"), kernels.place_spans, _WATERFALL, _waterfall_by_joins
    )


def critical_paths(spans: DataFrame) -> DataFrame:
    """Return the path from each trace's root to its last-finishing descendant, with each step's lead time."""
    return _apply_per_trace(
        spans.drop("is_error", "span_name"),
        kernels.critical_spans,
        _CRITICAL_PATH,
        _critical_paths_by_joins,
    )


def _apply_per_trace(
    spans: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    join_fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    row_limit = rows_per_task(spans)
    ordinary, oversized, row_count = split_oversized(spans, ["trace_id"], row_limit)
    num_buckets = row_count * _BUCKETS_PER_TASK // row_limit + 1
    bucketed = ordinary.selectExpr(
        "*", f"pmod(xxhash64(trace_id), {num_buckets}) AS bucket"
    )
    kernel_results = bucketed.groupBy("bucket").applyInArrow(kernel, schema)
    return union_by_name(
        [
            kernel_results,
            None if oversized is None else join_fallback(_with_ancestry(oversized)),
        ]
    )


def _with_ancestry(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and add their parent (`next`), topmost ancestor (`top`) and `depth`.

    `next` is null if the parent is missing; `top` and `depth` are null if the ancestry contains a cycle.
    """
    distinct_spans = materialize(spans.distinct())
    parents = distinct_spans.selectExpr(
        "trace_id",
        "span_id AS parent_id",
        "span_id AS next",
        "service AS parent_service",
    )
    nodes = materialize(
        attach(distinct_spans, parents, ["trace_id", "parent_id"]).selectExpr(
            "*", "span_id AS node"
        )
    )
    return materialize(
        nodes.join(find_roots(nodes, ["trace_id"]), ["trace_id", "node"], "left")
    )


def _waterfall_by_joins(spans: DataFrame) -> DataFrame:
    root_states = spans.where("depth = 0").selectExpr(
        "trace_id", "top", "IF(parent_id IS NULL, 'rooted', 'orphaned') AS state"
    )
    trace_starts = summarize(spans, ["trace_id"], "min(start_us) AS trace_start")
    return attach(
        attach(spans, root_states, ["trace_id", "top"]), trace_starts, ["trace_id"]
    ).selectExpr(
        *SPAN_KEY,
        "service",
        "span_name",
        "coalesce(state, 'cyclic') AS state",
        "top AS top_span_id",
        "int(depth) AS depth",
        "parent_service",
        "start_us - trace_start AS offset_us",
        "duration_us",
    )


def _critical_paths_by_joins(spans: DataFrame) -> DataFrame:
    roots = first_per_key(
        spans.where("parent_id IS NULL"), ["trace_id"], ["start_us", "span_id"]
    )
    rooted_spans = attach(
        spans,
        materialize(roots.select("trace_id", "top")),
        ["trace_id", "top"],
        "left_semi",
    )
    last_spans = first_per_key(
        rooted_spans, ["trace_id"], [f"~{SPAN_END}", "~depth", "span_id"]
    )
    path = materialize(
        spans.join(
            traverse_chains(rooted_spans, last_spans, ["trace_id"]),
            ["trace_id", "node"],
            "left_semi",
        )
    )
    next_steps = path.selectExpr(
        "trace_id", "depth - 1 AS depth", "start_us AS following_start"
    )
    return path.join(next_steps, ["trace_id", "depth"], "left").selectExpr(
        "trace_id",
        "int(depth) AS step",
        "span_id",
        "service",
        "coalesce(following_start - start_us, duration_us) AS lead_us",
    )
