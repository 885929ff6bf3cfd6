"""Test the skew-handling operators against plain Python reference implementations."""

from fractions import Fraction
from random import Random

from eventweir.operators import scans
from eventweir.operators.chains import find_roots, traverse_chains
from eventweir.operators.claims import with_claims
from eventweir.operators.dedup import drop_repeats
from eventweir.operators.firsts import drop_later_duplicates
from eventweir.operators.percentiles import percentiles
from eventweir.operators.relational import summarize
from eventweir.operators.skew import ROWS_PER_TASK_SETTING, attach, split_oversized
from eventweir.operators.sweeps import split_for_sweep, sweep
from eventweir.sources.scratch import materialize
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "warm", f"cold{rng.randrange(40)}"]) for _ in range(count)
    ]


def test_scans_aggregate_only_preceding_rows_per_key(either_spark):
    rng = Random(1)
    values = [None, *range(-5, 5)]
    rows = [
        (key, n // 7 - 9, n, rng.choice(values))
        for n, key in enumerate(generate_skewed_keys(rng, 200))
    ]
    scanned_df = scans.scan_preceding(
        create_df(
            either_spark,
            "key STRING, moment BIGINT, n BIGINT, v BIGINT",
            rng.sample(rows, len(rows)),
        ),
        ["key"],
        ["moment", "n"],
        most=scans.running_max("v"),
        fewest=scans.lowest("v"),
        summed=scans.total("v"),
        before=scans.previous("v"),
    )
    expected = []
    for key, _, n, _ in rows:
        preceding = [row[3] for row in rows[:n] if row[0] == key]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                n,
                max(non_null, default=None),
                min(non_null, default=None),
                sum(non_null),
                [None, *preceding][-1],
            )
        )
    assert (
        collect_sorted_rows(scanned_df, "n", "most", "fewest", "summed", "before")
        == expected
    )


def test_hot_key_scan_is_split_across_tasks_when_timestamps_tie(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).selectExpr("'hot' AS key", "0L AS moment", "id")
    scanned_df = scans.scan_preceding(
        df, ["key"], ["moment", "id"], place=scans.total("1")
    )
    partition_stats = collect_sorted_rows(
        summarize(
            scanned_df, ["spark_partition_id()"], "count(*)", "count_if(place != id)"
        )
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 12_000
    assert not any(mismatches for _, _, mismatches in partition_stats)


def test_split_isolates_only_oversized_keys(spark):
    df = spark.range(30_000).selectExpr("IF(id < 10000, -1, id div 10) AS key")
    regular_df, oversized_df, total_rows = split_oversized(df, ["key"], limit=2000)
    assert (
        regular_df.count(),
        collect_sorted_rows(oversized_df.distinct()),
        total_rows,
    ) == (20_000, [(-1,)], 30_000)


def test_join_with_aggregate_on_same_key_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS v"
    )
    min_per_key_df = summarize(df, ["key"], "min(v) AS least")
    joined_df = summarize(
        attach(df, min_per_key_df, ["key"]), ["key"], "count_if(v > least)"
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_percentiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "wide": [rng.randrange(-(10**9), 10**12) for _ in range(500)],
        "narrow": [10**9 + rng.randrange(50) for _ in range(300)],
        "extreme": [-(2**63), 2**63 - 1, 0],
        "single": [7],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("unknown", None)]
    quantiles = {"least": 0, "p50": 0.5, "p999": 0.999, "most": 1}

    def compute_percentile(values, quantile):
        rank = Fraction(str(quantile)) * (len(values) - 1)
        ordered = [*sorted(values), 0]
        return ordered[int(rank)] + (ordered[int(rank) + 1] - ordered[int(rank)]) * (
            rank % 1
        )

    result_df = percentiles(
        create_df(spark, "key STRING, v BIGINT", rows), ["key"], "v", **quantiles
    )
    assert collect_sorted_rows(result_df) == sorted(
        (
            key,
            len(values),
            *(compute_percentile(values, quantile) for quantile in quantiles.values()),
        )
        for key, values in groups.items()
    )


def test_chain_traversal_reaches_roots_and_excludes_cycles(spark):
    chain = [(0, n, n + 1 if n < 20 else None) for n in range(21)]
    edges_df = create_df(
        spark,
        "scope INT, node INT, next INT",
        [*chain, (0, 30, 31), (0, 31, 30), (0, 32, 30), (1, 5, None)],
    )
    assert collect_sorted_rows(find_roots(edges_df, ["scope"])) == [
        *((0, n, 20, 20 - n) for n in range(21)),
        (1, 5, 5, 0),
    ]
    start_nodes_df = create_df(spark, "scope INT, node INT", [(0, 3)])
    assert collect_sorted_rows(
        traverse_chains(edges_df, start_nodes_df, ["scope"])
    ) == [(0, n) for n in range(3, 21)]


def test_claims_match_python_reference(either_spark):
    rng, ttl = Random(4), 10
    events = [
        (f"{key}/{span}", rng.randrange(-span, span))
        for span in (25, 400)
        for key in generate_skewed_keys(rng, 600)
    ]
    rows = sorted((*event, n) for n, event in enumerate(events))
    claim_starts, expected = {}, []
    for key, timestamp, n in rows:
        opens_claim = key not in claim_starts or timestamp >= claim_starts[key] + ttl
        claim_starts[key] = timestamp if opens_claim else claim_starts[key]
        expected.append((n, claim_starts[key], opens_claim))
    claims_df = with_claims(
        create_df(either_spark, "key STRING, instant BIGINT, n BIGINT", rows),
        "key",
        ttl,
        ["n"],
    )
    assert collect_sorted_rows(claims_df, "n", "claim_start", "opens_claim") == sorted(
        expected
    )


def deduplicate_in_python(events, horizon):
    deduped = []
    for event_id, event_time, n in events:
        if not any(
            seen_id == event_id and event_time - horizon <= seen_time <= event_time
            for seen_id, seen_time, _ in deduped
        ):
            deduped.append((event_id, event_time, n))
    return sorted(deduped)


def test_deduplication_matches_python_reference(either_spark):
    rng = Random(5)
    events = [
        (f"{key}/{drift}", drift * n // 4 + rng.randrange(-60, 60), 3 * n + drift)
        for drift in (-1, 0, 1)
        for n, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    deduped_df = drop_repeats(
        create_df(
            either_spark, "event_id STRING, occurred_at BIGINT, n BIGINT", events
        ),
        ["n"],
        9,
    )
    assert collect_sorted_rows(deduped_df) == deduplicate_in_python(events, 9)


def test_only_ambiguous_rows_reach_python_and_payload_is_not_shuffled(
    spark, monkeypatch
):
    sweep_inputs = []

    def sweep_spy(df, key, *args):
        sweep_inputs.append(collect_sorted_rows(df, key))
        return sweep(df, key, *args)

    for module in ("claims", "dedup"):
        monkeypatch.setattr(f"eventweir.operators.{module}.sweep", sweep_spy)
    event_times = [
        ("single", 0),
        ("retried", 0),
        ("retried", 5),
        ("contested", 0),
        ("contested", 50),
        ("contested", 55),
    ]
    rows = [(*row, n, "{}") for n, row in enumerate(event_times)]
    events_df = materialize(
        create_df(
            spark, "event_id STRING, occurred_at BIGINT, n BIGINT, payload STRING", rows
        )
    )
    with_claims(
        events_df.selectExpr("event_id", "occurred_at AS instant"), "event_id", 9
    )
    deduped_df = drop_repeats(events_df, ["n"], 9)
    first_seen_df = drop_later_duplicates(events_df, "event_id", ["n"])
    assert sweep_inputs == [[("contested",), ("contested",)]] * 2
    assert (
        collect_sorted_rows(deduped_df, "n"),
        collect_sorted_rows(first_seen_df, "n"),
    ) == ([(0,), (1,), (3,), (4,)], [(0,), (1,), (3,)])
    assert "hashpartitioning" not in get_physical_plan(deduped_df) + get_physical_plan(
        first_seen_df
    )


def test_constrained_session_triggers_hot_key_plan(cramped_spark):
    keys_df = create_df(
        cramped_spark,
        "key STRING",
        [(key,) for key in generate_skewed_keys(Random(0), 600)],
    )
    assert collect_sorted_rows(
        split_for_sweep(keys_df, ["key"]).oversized.distinct()
    ) == [("hot",), ("warm",)]


def test_dropped_duplicates_do_not_extend_horizon_and_older_events_are_kept(spark):
    hour_ms = 3_600_000
    times_by_id = {
        "a": [0, 23 * hour_ms, 25 * hour_ms, 24 * hour_ms, 0],
        "b": [0, 24 * hour_ms, 24 * hour_ms + 1],
        "c": [100, 50, 100],
    }
    times_by_id["extreme"] = [2**63 - 1, -(2**63), 2**63 - 1, -(2**63) + 1]
    events = [
        (event_id, event_time)
        for event_id, event_times in times_by_id.items()
        for event_time in event_times
    ]
    events_df = create_df(
        spark,
        "event_id STRING, occurred_at BIGINT, n BIGINT",
        [(*e, n) for n, e in enumerate(events)],
    )
    assert collect_sorted_rows(drop_repeats(events_df, ["n"]), "n") == [
        (n,) for n in (0, 2, 5, 7, 8, 9, 11, 12)
    ]
