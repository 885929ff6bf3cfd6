"""Join-based traversal of chains and graphs that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize, materialize_and_measure

_STEPS_PER_PASS = 3


def traverse_chains(
    edges: DataFrame, start_nodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return all nodes on the chains that begin at `start_nodes`.

    `edges` has `group_cols`, `node` and `next`; `start_nodes` has `group_cols` and `node`.
    Chains must be acyclic and disjoint. Pointer jumping doubles the distance each edge spans, so a chain
    of n nodes takes log2(n) iterations. Each iteration prunes unvisited nodes with no incoming edge.
    """
    join_keys = [*group_cols, "node"]
    visited = materialize(start_nodes.selectExpr(*join_keys))
    pointers = materialize(
        edges.where("next IS NOT NULL").selectExpr(*join_keys, "next")
    )
    while True:
        successors = pointers.join(visited, join_keys, "left_semi").selectExpr(
            *group_cols, "next AS node"
        )
        new_nodes, num_new_nodes = materialize_and_measure(successors)
        if not num_new_nodes:
            return visited
        visited = visited.unionByName(new_nodes)
        reachable = (
            pointers.selectExpr(*group_cols, "next AS node")
            .unionByName(visited)
            .distinct()
        )
        first_hops = pointers.join(reachable, join_keys, "left_semi").selectExpr(
            *group_cols, "node AS origin", "next AS node"
        )
        pointers = materialize(
            attach(first_hops, pointers, join_keys, "inner").selectExpr(
                *group_cols, "origin AS node", "next"
            )
        )


def find_roots(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each node's root as `top` and the number of edges to that root as `depth`.

    `edges` has `group_cols`, `node` and `next`, which is another node or null. Nodes whose chain
    leads into a cycle are dropped. Takes log2(n) iterations, where n is the length of the longest chain.
    """
    initial_state = edges.selectExpr(
        *group_cols,
        "node",
        "coalesce(next, node) AS top",
        "bigint(next IS NOT NULL) AS depth",
        "next IS NULL AS ended",
    )
    state, num_newly_resolved = materialize_and_measure(
        initial_state, "count_if(ended)"
    )
    resolved = state.where("ended")
    while num_newly_resolved:
        ancestors = resolved.unionByName(state.where("NOT ended")).selectExpr(
            *group_cols, "node AS top", "top AS higher", "depth AS rise", "ended"
        )
        joined = attach(
            state.where("NOT ended").drop("ended"),
            ancestors,
            [*group_cols, "top"],
            "inner",
        )
        state, num_newly_resolved = materialize_and_measure(
            joined.selectExpr(
                *group_cols, "node", "higher AS top", "depth + rise AS depth", "ended"
            ),
            "count_if(ended)",
        )
        resolved = resolved.unionByName(state.where("ended"))
    return resolved.drop("ended")


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], metric_expr: str
) -> DataFrame:
    """Apply `step` until `state` reaches a fixed point. `metric_expr` is an aggregate that changes whenever any row does."""
    metric = object()
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = step(state)
        previous_metric = metric
        state, metric = materialize_and_measure(state, metric_expr)
        if metric == previous_metric:
            return state
