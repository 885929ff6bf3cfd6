"""Sharding by consistent hashing with bounded loads, using only Spark expressions.

Follows Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Rows on
the same arc between two virtual nodes probe the shards in the same order. Spark therefore counts the
rows per arc, the driver turns those few counts into per-shard quotas, and each row's rank within
its arc determines which quota it falls into.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)

from eventweir.functions.literals import count_below
from eventweir.llm.frames import column
from eventweir.operators.relational import summarize
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize, materialize_and_measure

_QUOTAS_TYPE = "ARRAY<STRUCT<alone: BOOLEAN, arc: INT, from_rank: BIGINT, n_rows: BIGINT, shard: INT, from_slot: BIGINT>>"
_ARC_KEYS = ["alone", "arc"]
_SLICE_KEYS = [*_ARC_KEYS, "stretch", "salt"]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    A row is assigned to the owner of the first virtual node after its key's hash, probing clockwise past
    full shards. Without `slack`, shard sizes differ by at most one row. With it, a shard can exceed
    the mean size by that fraction, and fewer rows are reassigned when the data or shard count changes.

    Rows that share a key, including null, are assigned first. They are co-located unless such groups
    alone exceed a shard's capacity, in which case `id_col` determines which rows overflow. Duplicate
    rows get separate slots. All columns are shuffled, so pass ids and digests rather than full texts.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    node_hashes, node_shards = zip(*ring_nodes(n_shards, virtual_nodes))
    input_cols = df.drop("shard", "slot").columns
    hashes = xxhash64(column(key_col)).alias("point"), xxhash64(column(id_col)).alias(
        "draw"
    )
    hashed, total_rows = materialize_and_measure(
        df.select(struct(*map(column, input_cols)).alias("original"), *hashes)
    )
    sliced = materialize(_slice_arcs(hashed, node_hashes, total_rows))
    slice_sizes = summarize(sliced, _SLICE_KEYS, "count(*) AS n_rows")

    # The driver collects at most two counts per virtual node and broadcasts as many quotas, plus one per shard.
    arc_counts = {
        (is_singleton, arc): count
        for is_singleton, arc, count in summarize(
            slice_sizes, _ARC_KEYS, "sum(n_rows)"
        ).collect()
    }
    quotas_json = json.dumps(
        list(
            _allocate_quotas(
                arc_counts, node_shards, _shard_capacities(total_rows, n_shards, slack)
            )
        )
    )
    quotas = df.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(quotas_json), _QUOTAS_TYPE))
    )

    slice_offset = "sum(n_rows) OVER (PARTITION BY alone, arc ORDER BY stretch, salt) - n_rows AS rows_before"
    rank_in_slice = f"row_number() OVER (PARTITION BY {', '.join(_SLICE_KEYS)} ORDER BY point, draw) - 1"
    ranked = sliced.join(
        slice_sizes.selectExpr(*_SLICE_KEYS, slice_offset), _SLICE_KEYS
    ).selectExpr("*", f"rows_before + {rank_in_slice} AS rank")
    assigned = ranked.join(broadcast(quotas), _ARC_KEYS).where(
        "rank >= from_rank AND rank < from_rank + n_rows"
    )
    restored_cols = (col("original")[name].alias(name) for name in input_cols)
    return assigned.select(
        *restored_cols, "shard", expr("from_slot + rank - from_rank AS slot")
    )


def ring_nodes(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's (hash, shard) in clockwise order. Adding a shard does not move existing nodes."""
    return sorted(
        (
            int.from_bytes(
                hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
            ),
            shard,
        )
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def _slice_arcs(
    hashed: DataFrame, node_hashes: Sequence[int], total_rows: int
) -> DataFrame:
    """Find each row's arc, then split arcs and salt skewed keys into slices that can be ranked in parallel.

    Each slice holds about sqrt(`total_rows`) rows, which keeps both slice size and slice count small.
    """
    rows_per_slice = math.isqrt(total_rows) + 1
    group_sizes = summarize(hashed, ["point"], "count(*) AS group_rows").where(
        "group_rows > 1"
    )
    return attach(hashed, group_sizes, ["point"]).selectExpr(
        *hashed.columns,
        "group_rows IS NULL AS alone",
        f"{count_below('point', node_hashes, 'bigint')} % {len(node_hashes)} AS arc",
        f"IF(group_rows IS NULL, shiftright(point, {64 - rows_per_slice.bit_length()}), point) AS stretch",
        f"pmod(draw, coalesce(group_rows, 0) DIV {rows_per_slice} + 1) AS salt",
    )


def _shard_capacities(total_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / n_shards)] * n_shards
    return [
        total_rows // n_shards + (shard < total_rows % n_shards)
        for shard in range(n_shards)
    ]


def _allocate_quotas(
    arc_counts: Mapping[tuple[bool, int], int],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[dict]:
    """Allocate each arc's rows to shards, advancing all arcs one node at a time so that nearer arcs take priority."""
    loads = [0] * len(capacities)
    for is_singleton in (False, True):
        unassigned = {
            arc: count
            for (singleton_flag, arc), count in sorted(arc_counts.items())
            if singleton_flag == is_singleton
        }
        for probe_offset in range(len(node_shards)):
            for arc, count in unassigned.items():
                shard = node_shards[(arc + probe_offset) % len(node_shards)]
                if n_assigned := min(count, capacities[shard] - loads[shard]):
                    rank_range = {
                        "from_rank": arc_counts[is_singleton, arc] - count,
                        "n_rows": n_assigned,
                    }
                    yield {
                        "alone": is_singleton,
                        "arc": arc,
                        **rank_range,
                        "shard": shard,
                        "from_slot": loads[shard],
                    }
                    loads[shard] += n_assigned
                    unassigned[arc] -= n_assigned
            unassigned = {arc: count for arc, count in unassigned.items() if count}
