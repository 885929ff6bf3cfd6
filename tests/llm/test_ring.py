import bisect
import zlib
from collections import Counter

import pytest
from eventweir.llm.ring import assign_shards, ring_nodes
from tests.llm.corpus import (
    make_edge_case_documents,
    create_df,
    sort_rows,
    collect_sorted_rows,
    sample,
)


def count_rows_per_shard(assignments, num_shards):
    """Assert that each shard's slots are contiguous and return the row count per shard."""
    row_counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(row_counts[shard])
    ]
    return [row_counts[shard] for shard in range(num_shards)]


def test_clockwise_assignment_skips_only_full_shards(spark):
    sharded_df = assign_shards(
        spark.range(3_000).toDF("doc_id"), 6, virtual_nodes=3, slack=0.25
    )
    rows = collect_sorted_rows(
        sharded_df.selectExpr("xxhash64(doc_id)", "shard", "slot")
    )
    row_counts = count_rows_per_shard([row[1:] for row in rows], 6)
    assert max(row_counts) == 625
    node_hashes, node_shards = zip(*ring_nodes(6, 3))
    for key_hash, shard, _ in rows:
        probe_order = (node_shards * 2)[bisect.bisect_left(node_hashes, key_hash) :]
        assert all(
            row_counts[skipped_shard] == 625
            for skipped_shard in probe_order[: probe_order.index(shard)]
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        set(collect_sorted_rows(assign_shards(docs_df, num_shards), "doc_id", "shard"))
        for num_shards in (16, 17)
    )
    assert len(after - before) < 20_000 * 2.5 / 17


def test_hot_key_overflow_keeps_shards_balanced(spark):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    assert (
        count_rows_per_shard(
            collect_sorted_rows(
                assign_shards(docs_df, 12, key_col="key"), "shard", "slot"
            ),
            12,
        )
        == [500] * 12
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_documents()
    docs_df = create_df(spark, rows).selectExpr(
        "*", "'x' AS shard", "1 AS point", "2 AS rank", "3 AS `a.b`"
    )
    sharded_df = assign_shards(docs_df, 32)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "point",
        "rank",
        "a.b",
        "shard",
        "slot",
    ]
    result = collect_sorted_rows(sharded_df)
    assert sort_rows(row[:5] for row in result) == sort_rows(
        (*row, 1, 2, 3) for row in rows
    )
    assert max(count_rows_per_shard([row[5:] for row in result], 32)) == 1


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1).toDF("doc_id"), 0)
