"""Python kernels that run on executors, on Arrow data that Spark has grouped and sorted.

Each needs sequential or recursive logic that built-in functions can't express. The module is pickled
by value so that executors don't need the package installed; it must not import from the package.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sweep_claims(
    batches: Iterator[pa.RecordBatch], key: str, lifetime: int
) -> Iterator[pa.RecordBatch]:
    """Add `claim_start` and `opens_claim` to rows sorted by key and `instant`, finding claims by binary search."""
    start = 0
    for batch, is_group_start in _with_group_starts(batches, key):
        instants = batch["instant"].to_numpy()
        instant_list = instants.tolist()
        opens_claim = is_group_start.copy()
        previous_start = start
        for row, end in pairwise(
            [0, *(np.flatnonzero(is_group_start[1:]) + 1).tolist(), len(batch)]
        ):
            start = instant_list[row] if is_group_start[row] else start
            while (row := bisect_left(instant_list, start + lifetime, row, end)) < end:
                opens_claim[row], start = True, instant_list[row]
        starts = np.append(previous_start, instants[opens_claim])[
            np.cumsum(opens_claim)
        ]
        yield batch.append_column("claim_start", pa.array(starts)).append_column(
            "opens_claim", pa.array(opens_claim)
        )


def sweep_repeats(
    batches: Iterator[pa.RecordBatch], key: str, horizon: int
) -> Iterator[pa.RecordBatch]:
    """Add `is_repeat`, flagging rows that occurred at most `horizon` after a retained row with the same key.

    Rows must be sorted by key and arrival. Time is bucketed by `horizon`, so only the earliest retained
    timestamp in a row's bucket and the latest in the previous bucket need checking. A bucket's latest
    timestamp is always the first one retained in it. Keys with a single row are skipped.
    """
    earliest, latest = {}, {}
    for batch, group_starts in _with_group_starts(batches, key):
        rows = np.flatnonzero(~(group_starts & np.append(group_starts[1:], False)))
        is_repeat = np.zeros(len(batch), bool)
        times = batch["occurred_at"].to_numpy()
        for row, is_group_start, time in zip(
            rows.tolist(), group_starts[rows].tolist(), times[rows].tolist()
        ):
            if is_group_start:
                earliest, latest = {}, {}
            bucket = time // horizon
            if (
                earliest.get(bucket, np.inf) <= time
                or latest.get(bucket - 1, -np.inf) >= time - horizon
            ):
                is_repeat[row] = True
            else:
                earliest[bucket] = time
                latest.setdefault(bucket, time)
        yield batch.append_column("is_repeat", pa.array(is_repeat))


def place_spans(spans: pa.Table) -> pa.Table:
    """Compute each span's position in its trace tree. The input must contain whole traces."""
    spans, trace, parent = _link_parent_spans(spans)
    top, depth, is_cyclic = _resolve_ancestors(parent)
    is_rooted = pc.is_null(spans["parent_id"]).to_numpy()[top]
    start = spans["start_us"].to_numpy()
    trace_start = np.full(trace.max() + 1, start.max())
    np.minimum.at(trace_start, trace, start)
    return pa.table(
        {
            **{
                name: spans[name]
                for name in ("trace_id", "span_id", "service", "span_name")
            },
            "state": pa.array(["orphaned", "rooted", "cyclic"]).take(
                np.where(is_cyclic, 2, is_rooted)
            ),
            "top_span_id": spans["span_id"].take(pa.array(top, mask=is_cyclic)),
            "depth": pa.array(depth.astype(np.int32), mask=is_cyclic),
            "parent_service": spans["service"].take(pa.array(parent, mask=parent < 0)),
            "offset_us": start - trace_start[trace],
            "duration_us": spans["duration_us"],
        }
    )


def critical_spans(spans: pa.Table) -> pa.Table:
    """Return each trace's critical path, from its root to the last descendant to end. Requires whole traces."""
    spans, trace, parent = _link_parent_spans(spans)
    top, depth, _ = _resolve_ancestors(parent)
    start = spans["start_us"].to_numpy()
    duration = spans["duration_us"].to_numpy()

    def select_first_per_trace(
        candidates: np.ndarray, *sort_keys: np.ndarray
    ) -> np.ndarray:
        columns = [trace, *sort_keys, spans["span_id"]]
        ranking = pa.table(columns, names=[str(n) for n in range(len(columns))]).take(
            candidates
        )
        ranked = candidates[
            pc.sort_indices(
                ranking, [(name, "ascending") for name in ranking.column_names]
            )
        ]
        return ranked[np.unique(trace[ranked], return_index=True)[1]]

    roots = select_first_per_trace(
        np.flatnonzero(pc.is_null(spans["parent_id"]).to_numpy()), start
    )
    current = select_first_per_trace(
        np.flatnonzero(np.isin(top, roots)), ~(start + duration), ~depth
    )
    on_path = np.zeros(len(parent), bool)
    lead_us = duration.copy()
    while current.size:
        on_path[current] = True
        children = current[parent[current] >= 0]
        current = parent[children]
        lead_us[current] = start[children] - start[current]
    path = {
        "trace_id": spans["trace_id"],
        "step": depth.astype(np.int32),
        "span_id": spans["span_id"],
        "service": spans["service"],
        "lead_us": lead_us,
    }
    return pa.table(path).filter(on_path)


def _with_group_starts(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a boolean mask marking the first row of each key."""
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key]
        yield batch, np.append(
            keys[0] != last_key,
            pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False),
        )
        last_key = keys[-1]


def _link_parent_spans(spans: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the deduplicated spans, their trace indices and their parent row indices (-1 if none)."""
    span_ids = pc.unique(spans["span_id"])
    trace = pc.index_in(spans["trace_id"], pc.unique(spans["trace_id"])).cast(
        pa.int64()
    )

    def encode_span_key(column: str) -> pa.ChunkedArray:
        return pc.add(
            pc.multiply(trace, len(span_ids)), pc.index_in(spans[column], span_ids)
        )

    span_keys, unique_indices = np.unique(
        encode_span_key("span_id").to_numpy(), return_index=True
    )
    parent = pc.index_in(
        encode_span_key("parent_id").take(unique_indices), pa.array(span_keys)
    ).fill_null(-1)
    return (
        spans.take(unique_indices),
        trace.to_numpy()[unique_indices],
        parent.to_numpy(),
    )


def _resolve_ancestors(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's topmost ancestor, its depth, and whether its parent chain reaches a cycle."""
    top = np.where(parent < 0, np.arange(len(parent)), parent)
    depth = (parent >= 0).astype(np.int64)
    for _ in range(len(parent).bit_length()):
        depth, top = depth + depth[top], top[top]
    return top, depth, parent[top] >= 0
