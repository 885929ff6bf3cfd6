"""Service dependency graph: call statistics and migration order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.operators.chains import iterate_until_converged
from eventweir.operators.percentiles import micros_to_ms, percentiles
from eventweir.operators.relational import union_by_name, summarize
from eventweir.operators.skew import attach
from eventweir.operators.traces import SPAN_KEY
from eventweir.sources.scratch import materialize

_EDGE_KEY = ["caller", "callee"]


def _cross_service_calls(spans: DataFrame) -> DataFrame:
    """Return the spans whose service (`callee`) differs from their parent's service (`caller`)."""
    children = spans.where("service IS NOT NULL AND parent_id IS NOT NULL").selectExpr(
        *SPAN_KEY, "parent_id", "service AS callee", "duration_us", "is_error"
    )
    parents = spans.where("service IS NOT NULL").selectExpr(
        "trace_id", "span_id AS parent_id", "service AS caller"
    )
    return attach(
        children, parents.distinct(), ["trace_id", "parent_id"], "inner"
    ).where("caller != callee")


def call_statistics(spans: DataFrame) -> DataFrame:
    """Compute call volume, error count and tail latency for each caller-callee pair."""
    calls = materialize(
        _cross_service_calls(spans)
        .distinct()
        .selectExpr(*_EDGE_KEY, "trace_id", "duration_us", "is_error")
    )
    counts = summarize(
        calls,
        _EDGE_KEY,
        "count(*) AS calls",
        "count(DISTINCT trace_id) AS traces",
        "count_if(is_error) AS errors",
    )
    latencies = percentiles(calls, _EDGE_KEY, "duration_us", p95=0.95)
    return counts.join(latencies, _EDGE_KEY).selectExpr(
        *counts.columns, f"{micros_to_ms('p95')} AS p95_ms"
    )


def migration_order(spans: DataFrame) -> DataFrame:
    """Return each service's strongly connected component, topological rank (leaves first) and dependent count.

    Any service that reaches a caller also reaches its callee, so the two share a component if and
    only if their dependent counts are equal. Labels are then propagated within components, and
    ranks between them.
    """
    self_loops = spans.where("service IS NOT NULL").selectExpr(
        "service AS caller", "service AS callee"
    )
    edges = materialize(
        union_by_name(
            [_cross_service_calls(spans).select(*_EDGE_KEY), self_loops]
        ).distinct()
    )
    sorted_services = edges.where("caller = callee").orderBy("caller")
    services = materialize(
        sorted_services.selectExpr(
            "caller AS service", "monotonically_increasing_id() AS number"
        )
    )
    dependent_counts = _count_dependents(services, edges)

    def alias_dependent_counts(role: str) -> DataFrame:
        return dependent_counts.selectExpr(
            f"service AS {role}", f"dependents AS {role}_dependents"
        )

    labelled_edges = materialize(
        edges.join(alias_dependent_counts("caller"), "caller")
        .join(alias_dependent_counts("callee"), "callee")
        .selectExpr(
            "caller",
            "callee AS service",
            "caller_dependents = callee_dependents AS same_group",
        )
    )

    def propagate_to_callers(state: DataFrame) -> DataFrame:
        return summarize(
            state.join(labelled_edges, "service"),
            ["caller AS service"],
            "min(IF(same_group, leader, NULL)) AS leader",
            "bool_or(same_group AND caller != service) AS in_cycle",
            "max(migration_order + int(NOT same_group)) AS migration_order",
        )

    initial_state = services.selectExpr(
        "service", "number AS leader", "1 AS migration_order"
    )
    final_state = iterate_until_converged(
        initial_state,
        propagate_to_callers,
        "sum(migration_order - CAST(leader AS DECIMAL(20)))",
    )
    components = final_state.join(
        services.selectExpr("number AS leader", "service AS group_name"), "leader"
    )
    return components.join(dependent_counts, "service").select(
        "service", "group_name", "in_cycle", "migration_order", "dependents"
    )


def _count_dependents(services: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each service's transitive dependents. `edges` must include a self-loop for every service.

    Reachability is propagated along the edges as sparse bitsets of 64-bit words rather than as service pairs.
    """
    initial_state = services.selectExpr(
        "service AS caller",
        "number div 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bits",
    )

    def propagate_to_callees(reachability: DataFrame) -> DataFrame:
        return summarize(
            reachability.join(edges, "caller"),
            ["callee AS caller", "word"],
            "bit_or(bits) AS bits",
        )

    reachability = iterate_until_converged(
        initial_state, propagate_to_callees, "sum(bit_count(bits))"
    )
    return summarize(
        reachability, ["caller AS service"], "sum(bit_count(bits)) - 1 AS dependents"
    )
