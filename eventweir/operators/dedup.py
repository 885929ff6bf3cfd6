"""Deduplication by event id: drop duplicates by event time, flag them by arrival time, and count them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from eventweir.functions.clock import DAY_MS, DAY_US, floor_div, to_utc_date
from eventweir.operators import kernels
from eventweir.operators.chains import traverse_chains
from eventweir.operators.claims import with_claims
from eventweir.operators.firsts import arrival_order_expr, drop_arrivals
from eventweir.operators.relational import first_per_key, union_by_name, summarize
from eventweir.operators.scans import lowest, scan_preceding, scan_following
from eventweir.operators.skew import attach
from eventweir.operators.sweeps import split_for_sweep, sweep
from eventweir.sources.scratch import materialize


def drop_repeats(
    events: DataFrame, order: Sequence[str], horizon_ms: int = DAY_MS
) -> DataFrame:
    """Drop each event whose id was already kept with an event time at most `horizon_ms` before its own.

    Dropped events don't suppress others, and an event older than all kept events with its id is kept.
    `order` must uniquely identify each event. Only ids, times and positions are shuffled by id.
    """
    return drop_arrivals(events, order, find_repeats(events, order, horizon_ms))


def find_repeats(
    events: DataFrame, order: Sequence[str], horizon_ms: int = DAY_MS
) -> DataFrame:
    """Return the `_arrival` position of each event that `drop_repeats` drops.

    The first event per id is kept and suppresses all duplicates within the horizon after it. Only the
    few occurrences outside that range depend on each other and need sequential processing.
    """
    occurrences = events.selectExpr(
        "event_id", "occurred_at", arrival_order_expr(order)
    )
    id_stats = summarize(
        occurrences,
        ["event_id"],
        "min(struct(_arrival, occurred_at)) AS head",
        "count(*) AS copies",
    )
    later = attach(
        occurrences, id_stats.where("copies > 1"), ["event_id"], "inner"
    ).where("_arrival != head._arrival")
    in_horizon = f"coalesce(try_subtract(occurred_at, head.occurred_at) BETWEEN 0 AND {horizon_ms}, false)"
    candidates = materialize(
        later.selectExpr(
            "event_id", "occurred_at", "_arrival.*", f"{in_horizon} AS is_repeat"
        )
    )

    order_cols = occurrences.schema["_arrival"].dataType.names
    regular, oversized, _ = split_for_sweep(
        candidates.where("NOT is_repeat").drop("is_repeat"), ["event_id"]
    )
    join_result = (
        None
        if oversized is None
        else _flag_repeats_by_joins(oversized, order_cols, horizon_ms)
    )
    flagged = union_by_name(
        [
            candidates,
            _flag_repeats_by_sweep(regular, order_cols, horizon_ms),
            join_result,
        ]
    )
    return flagged.where("is_repeat").selectExpr(arrival_order_expr(order_cols))


def _flag_repeats_by_sweep(
    occurrences: DataFrame, order_cols: list[str], horizon: int
) -> DataFrame:
    """Add `is_repeat` by processing each id's occurrences sequentially."""
    kernel = partial(kernels.sweep_repeats, horizon=horizon)
    return sweep(occurrences, "event_id", order_cols, kernel, "is_repeat BOOLEAN")


def _flag_repeats_by_joins(
    occurrences: DataFrame, order_cols: list[str], horizon: int
) -> DataFrame:
    """Compute the same `is_repeat` flag with joins and sliced scans, for ids with too many rows to sweep.

    Event time is bucketed into cells one horizon wide. The first occurrence kept in a cell (its head)
    has the latest kept time there, so it alone determines what the cell suppresses in the next one. An
    unsuppressed occurrence is kept if its time is lower than all preceding unsuppressed ones in its cell.
    """
    dedup_keys = ["event_id", "occurred_at"]
    cells = materialize(
        first_per_key(
            occurrences.select(*dedup_keys, *order_cols), dedup_keys, order_cols
        ).selectExpr(
            "*",
            f"{floor_div('occurred_at', horizon)} AS cell",
            f"struct({', '.join(order_cols)}, occurred_at) AS node",
        )
    )
    heads = _cell_heads(cells, horizon).selectExpr(
        "event_id",
        f"{floor_div('node.occurred_at', horizon)} + 1 AS cell",
        "node AS head",
    )
    unsuppressed = attach(cells, heads, ["event_id", "cell"]).where(
        f"CASE WHEN head < node THEN occurred_at - head.occurred_at > {horizon} ELSE true END"
    )
    with_min = scan_preceding(
        materialize(unsuppressed),
        ["event_id", "cell"],
        order_cols,
        floor=lowest("occurred_at"),
    )
    retained = with_min.where("floor IS NULL OR occurred_at < floor").selectExpr(
        *order_cols, "false AS is_repeat"
    )
    return occurrences.join(retained, order_cols, "left").fillna({"is_repeat": True})


def _cell_heads(cells: DataFrame, horizon: int) -> DataFrame:
    """Find cell heads by linking each occurrence to the next head, as if it were a head, and traversing the links."""
    cell_keys = ["event_id", "cell"]
    first_nodes = materialize(summarize(cells, cell_keys, "min(node) AS node"))

    def shift_first_nodes(offset: int, alias: str) -> DataFrame:
        return first_nodes.selectExpr(
            "event_id", f"cell - {offset} AS cell", f"node AS {alias}"
        )

    boundaries = union_by_name(
        [
            cells.selectExpr("event_id", "cell", "node", "false AS is_reach"),
            cells.selectExpr(
                "event_id", "cell + 1 AS cell", "node", "true AS is_reach"
            ),
        ]
    )
    time_order = [f"pmod(node.occurred_at, {horizon})", "int(is_reach)"]
    horizon_ends = scan_following(
        boundaries,
        cell_keys,
        time_order,
        first_beyond=lowest("IF(is_reach, NULL, node)"),
    ).where("is_reach")
    candidates = horizon_ends.selectExpr(
        "event_id", "cell - 1 AS cell", "node", "first_beyond"
    )
    candidates = attach(
        candidates, shift_first_nodes(1, "first_of_next"), cell_keys, "inner"
    )
    candidates = attach(candidates, shift_first_nodes(2, "first_after_next"), cell_keys)
    edges = candidates.selectExpr(
        "event_id",
        "node",
        "IF(first_of_next < node, first_of_next, coalesce(first_beyond, first_after_next)) AS next",
    )
    start_nodes = first_nodes.join(
        shift_first_nodes(-1, "first_before"), cell_keys, "left_anti"
    )
    return traverse_chains(edges, start_nodes, ["event_id"])


def mark_duplicates(records: DataFrame, lifetime_us: int = DAY_US) -> DataFrame:
    """Flag records that arrive within `lifetime_us` of the last non-duplicate record with the same id.

    Records with a null or empty id are never duplicates.
    """
    position_cols = ["partition_id", "record_offset"]
    arrivals = records.selectExpr(
        *position_cols, "event_id", "unix_micros(appended_at) AS instant"
    )
    flagged = with_claims(
        arrivals.where("event_id != ''"), "event_id", lifetime_us, position_cols
    ).selectExpr(
        *position_cols,
        "NOT opens_claim AS is_duplicate",
        "timestamp_micros(claim_start) AS claimed_at",
    )
    return union_by_name(
        [
            flagged,
            arrivals.where("coalesce(event_id, '') = ''").selectExpr(
                *position_cols, "false AS is_duplicate"
            ),
        ]
    )


def repeated_ids(records: DataFrame) -> DataFrame:
    """Return duplicated ids with their record count and number of distinct content variants.

    Payloads are compared by SHA-256 to avoid shuffling them.
    """
    variants = summarize(
        records.where("event_id IS NOT NULL"),
        [
            "event_id",
            "event_type",
            "occurred_at",
            "unhex(sha2(payload, 256)) AS digest",
        ],
        "count(*) AS copies",
        "min(appended_at) AS first_seen",
        "max(appended_at) AS last_seen",
    )
    return summarize(
        variants,
        ["event_id"],
        "sum(copies) AS copies",
        "count(*) AS variants",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    ).where("copies > 1")


def estimate_distinct_ids(records: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """Estimate distinct ids per arrival date, and overall ('all') by merging the daily sketches.

    The default HyperLogLog size has a standard error of 0.4%. Ids are hashed first because the
    sketch ignores empty strings.
    """
    daily_sketches = summarize(
        records.where("event_id IS NOT NULL"),
        [f"{to_utc_date('appended_at')} AS day"],
        "count(*) AS arrivals",
        f"hll_sketch_agg(xxhash64(event_id), {sketch_bits}) AS sketch",
    )
    return summarize(
        daily_sketches.selectExpr(
            "explode(array(string(day), 'all')) AS period", "arrivals", "sketch"
        ),
        ["period"],
        "sum(arrivals) AS records",
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(arrivals)) AS distinct_ids",
    ).selectExpr("*", "1 - distinct_ids / records AS duplicate_share")
