"""Assign rows to claims: per-key TTL windows opened by a row, as in expiring dedup keys and request quotas.

A key's first claim starts at its earliest timestamp, which resolves most rows without leaving the JVM.
Each later claim's start depends on the previous claim, so the remaining rows are processed sequentially.
Keys too large for one task use joins instead: each timestamp links to the first timestamp outside
the claim it would open, and traversing these links from the earliest one yields the claims.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from eventweir.operators import kernels
from eventweir.operators.chains import traverse_chains
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.scans import (
    running_max,
    lowest,
    scan_preceding,
    scan_following,
    previous,
)
from eventweir.operators.skew import attach
from eventweir.operators.sweeps import split_for_sweep, sweep
from eventweir.sources.scratch import materialize


def with_claims(
    df: DataFrame, key: str, lifetime: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add `claim_start`, the start of the claim that each row opens or falls into, and `opens_claim`.

    `df` must have a non-null `key` and a BIGINT column `instant`; integer `tie_breakers` order rows
    with the same `instant`. A row with no active claim opens one that lasts for `lifetime` (end
    exclusive). Later rows don't extend it.
    """
    if lifetime < 1:
        raise ValueError("a claim must last for some time")
    sort_key = f"struct({', '.join(['instant', *tie_breakers])})"
    with_first = materialize(
        attach(df, summarize(df, [key], f"min({sort_key}) AS _first"), [key], "inner")
    )
    is_in_first_claim = f"instant - _first.instant < {lifetime}"
    claim_exprs = "_first.instant AS claim_start", f"{sort_key} = _first AS opens_claim"
    first_claim_rows = with_first.where(is_in_first_claim).selectExpr(
        *df.columns, *claim_exprs
    )

    regular, oversized, _ = split_for_sweep(
        with_first.where(f"NOT {is_in_first_claim}").select(*df.columns), [key]
    )
    kernel = partial(kernels.sweep_claims, lifetime=lifetime)
    sweep_result = sweep(
        regular,
        key,
        ["instant", *tie_breakers],
        kernel,
        "claim_start BIGINT, opens_claim BOOLEAN",
    )
    chain_result = (
        None
        if oversized is None
        else _claims_by_chain(oversized, key, lifetime, tie_breakers)
    )
    return union_by_name([first_claim_rows, sweep_result, chain_result])


def _claims_by_chain(
    df: DataFrame, key: str, lifetime: int, tie_breakers: Sequence[str]
) -> DataFrame:
    nodes = materialize(df.selectExpr(key, "instant AS node").distinct())
    boundaries = union_by_name(
        [
            nodes.selectExpr(
                "*", f"node + {lifetime} AS instant", "false AS is_arrival"
            ),
            nodes.selectExpr("*", "node AS instant", "true AS is_arrival"),
        ]
    )
    edges = scan_following(
        boundaries,
        [key],
        ["instant", "int(is_arrival)"],
        next=lowest("IF(is_arrival, node, NULL)"),
    )
    claim_starts = traverse_chains(
        edges.where("NOT is_arrival"),
        summarize(nodes, [key], "min(node) AS node"),
        [key],
    )

    timeline = union_by_name(
        [df, claim_starts.selectExpr(key, "node", "node AS instant")]
    )
    order = [
        "instant",
        "int(node IS NULL)",
        *(f"coalesce({name}, 0)" for name in tie_breakers),
    ]
    scans = {
        "claim_start": running_max("node"),
        "opens_claim": previous("node IS NOT NULL"),
    }
    return (
        scan_preceding(timeline, [key], order, **scans)
        .where("node IS NULL")
        .drop("node")
    )
