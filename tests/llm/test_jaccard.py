import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from eventweir.llm import frames, jaccard
from eventweir.llm.components import connected_components
from eventweir.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    cluster_near_duplicates,
    tile_counts,
)
from eventweir.llm.prefix_filter import Tile
from eventweir.llm.shingle_ranks import ranked_sets
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_documents,
    create_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
    collect_sorted_rows,
    sample,
    words_of,
)


def shingles(text, n):
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, 1))
        if words
    )


def find_similar_pairs(rows, n, threshold):
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in rows
        if doc_id is not None and (shingle_set := shingles(text, n))
    ]
    for (left_id, a), (right_id, b) in combinations(shingle_sets, 2):
        if min(len(a), len(b)) >= 0.99 * threshold * max(len(a), len(b)):
            overlap = len(a & b)
            if Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(str(threshold)):
                yield min(left_id, right_id), max(left_id, right_id), overlap, len(
                    a
                ) + len(b) - overlap


def find_connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def compute_expected_clusters(rows, n, threshold):
    component_ids = find_connected_components(
        [pair[:2] for pair in find_similar_pairs(rows, n, threshold)]
    )
    return sort_rows(
        (doc_id, len(shingles(text, n)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def generate_near_duplicates(seed):
    """Generate variants of a few texts, many near the similarity threshold, with random IDs."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(400)}" for _ in range(length)] for length in (12, 40, 60, 90)
    ]
    for _ in range(300):
        words = list(rng.choice(texts[:4] if rng.random() < 0.7 else texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = [
                f"w{rng.randrange(400)}"
            ] * rng.randrange(2)
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_tiled_clustering_matches_brute_force(spark):
    config = SimilarityConfig(3, 0.85, block_bytes=10_000, tile_shingles=5_000)
    clusters_df = cluster_near_duplicates(
        create_df(spark, generate_near_duplicates(1)), config
    )
    assert collect_sorted_rows(clusters_df) == compute_expected_clusters(
        generate_near_duplicates(1), 3, 0.85
    )


def test_large_group_split_into_underfilled_tiles_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(60)]
    words_to_replace = (rng.sample(words, rng.randrange(1, 4)) for _ in range(400))
    rows = [
        (n, " ".join(f"x{n}" if word in replaced else word for word in words))
        for n, replaced in enumerate(words_to_replace)
    ]
    clusters_df = cluster_near_duplicates(
        create_df(spark, rows), SimilarityConfig(3, 0.8, tile_shingles=80_000)
    )
    assert collect_sorted_rows(clusters_df) == compute_expected_clusters(rows, 3, 0.8)


def test_tile_counts_balance_parallelism_and_tile_size(spark):
    size_and_weight_by_group = {
        1: (100, 10),
        2: (101, 10),
        3: (500, 10),
        4: (2000, 10),
        5: (6, 1000),
    }
    rows = [
        (group_id, weight)
        for group_id, (num_sets, weight) in size_and_weight_by_group.items()
        for _ in range(num_sets)
    ]
    counts_df = tile_counts(
        spark.createDataFrame(rows, "hub BIGINT, weight BIGINT"), tile_weight=1000
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        [(1, 1), (2, 3), (3, 8), (4, 20), (5, 6)]
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = sorted(generate_near_duplicates(2))
    representatives = {}
    for doc_id, text in rows:
        representatives.setdefault(shingles(text, 2), (doc_id, text))
    pairs = similar_pairs(
        create_df(spark, rows),
        SimilarityConfig(2, 0.8, block_bytes=10_000, tile_shingles=5_000),
    )
    assert collect_sorted_rows(pairs.links) == sort_rows(
        find_similar_pairs(representatives.values(), 2, 0.8)
    )
    members = ((doc_id, representatives[shingles(text, 2)][0]) for doc_id, text in rows)
    assert collect_sorted_rows(pairs.copies) == sort_rows(
        member for member in members if member[0] != member[1]
    )


def test_clusters_edge_case_rows_and_pair_at_exact_threshold(spark):
    def make_text(prefix, length):
        return " ".join(f"{prefix}{n}" for n in range(length))

    boundary_texts = [
        make_text("a", 23),
        make_text("a", 20),
        make_text("b", 22),
        make_text("b", 19),
    ]
    rows = make_edge_case_documents(
        "ONE",
        "no id",
        "Said\ttwice ",
        "same id, OTHER text",
        generate_prose(0, 249_000),
        *boundary_texts,
    )
    docs_df = create_df(spark, rows).selectExpr("*", "1 AS block", "2 AS component_id")
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df, SimilarityConfig(4, 0.85))
    ) == compute_expected_clusters(rows, 4, 0.85)


def test_identical_rows_are_deduplicated_before_ranking_and_all_assigned_clusters(
    spark, monkeypatch
):
    ranking_inputs = []
    monkeypatch.setattr(
        jaccard,
        "ranked_sets",
        lambda df, *args: ranking_inputs.append(df) or ranked_sets(df, *args),
    )
    distinct_rows = [
        (1, "a b c d e f"),
        (2, "A b c d e f"),
        (2, "other"),
        (None, "a b c d e f"),
        (None, ""),
    ]
    clusters_df = cluster_near_duplicates(
        create_df(spark, distinct_rows[:1] + 500 * distinct_rows[1:])
    )
    assert collect_sorted_rows(ranking_inputs[0]) == sort_rows(distinct_rows)
    assert collect_sorted_rows(clusters_df) == sort_rows(
        [(1, 2, 1)] + 500 * [(2, 2, 1), (2, 1, 1), (None, 2, None), (None, 0, None)]
    )


def test_deduplication_with_unique_ids_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [(1, "a b"), (2, "A b"), (None, "a b")])
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        [(1, "a b"), (None, "a b")]
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_keeps_one_document_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_IDS", broadcast_ids)
    rows = [
        (2, generate_prose(1, 99)),
        (1, generate_prose(1, 100)),
        (1, generate_prose(1, 100)),
        (3, None),
        (4, ""),
        (None, generate_prose(2, 9)),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows).selectExpr("*", "7 AS copy", "8 AS original")
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, 7, 8) for row in rows[2:]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_candidate_filters_have_no_false_negatives(threshold):
    rng = random.Random(5)
    token_sets = sorted(
        (set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(150)), key=len
    )
    tokens = [np.array(sorted(token_set), np.uint64) for token_set in token_sets]
    tile = Tile(
        tokens,
        np.array(list(map(len, token_sets))),
        np.arange(14, dtype=np.uint64),
        threshold,
    )
    for row, probe_set in enumerate(token_sets):
        expected = [
            n
            for n, other_set in enumerate(token_sets[:row])
            if len(probe_set & other_set) >= threshold * len(probe_set | other_set)
        ]
        assert tile.verify(row, tile.candidates(row))[0].tolist() == expected


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )
