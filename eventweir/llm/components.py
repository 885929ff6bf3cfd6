"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and each
step is a per-node minimum and a join that adaptive query execution can split, so skew from huge components is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.operators.relational import summarize
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize

_BIDIRECTIONAL_EDGES = (
    "inline(array(struct(node, lower AS other), struct(lower AS node, node AS other)))"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `component`, its smallest reachable id. Root nodes are omitted."""
    directed = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
    )
    current = materialize(directed.distinct())
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)))
    return current.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(edges, ["node AS lower"], "min(lower) AS lowest")
    return attach(edges, min_neighbours, ["lower"]).selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = summarize(edges, ["node"], "min(lower) AS lowest")
    joined = attach(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = summarize(
        edges.selectExpr(_BIDIRECTIONAL_EDGES),
        ["node"],
        "count(*) AS degree",
        "min(other) AS lowest",
    )
    return degrees.where("degree > 1 AND lowest < node").count() == 0
