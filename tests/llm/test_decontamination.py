import hashlib
import re
from collections import defaultdict

import pytest

from eventweir.llm import decontamination
from eventweir.llm.decontamination import find_contamination
from eventweir.sources.scratch import materialize
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_documents,
    create_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
    collect_sorted_rows,
    sample,
    generate_random_strings,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def compute_expected_contamination(docs, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = WORD.findall(ascii_lower(text))
        for start in range(max(len(words) - window + 1, 1)) if words else ():
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in docs:
        words = WORD.findall(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("automaton_bytes", [10**6, 200])
def test_edge_case_rows_match_brute_force_with_one_or_multiple_automata(
    spark, automaton_bytes
):
    alphabet = ["a ", "B-", "é ", "c\n", "d_", "É ", "1."]
    edge_case_items = [
        (None, "no ID"),
        (10, None),
        (10, "one"),
        (9, "one"),
        (9, "one"),
        (3, "?!"),
    ]
    edge_case_items.append((4, generate_prose(0, 250_000)[-90:]))
    rows = make_edge_case_documents(*generate_random_strings(alphabet, 150))
    items = [*enumerate(generate_random_strings(alphabet, 20, 12)), *edge_case_items]
    docs_df = create_df(spark, rows).selectExpr(
        "*", "'x' AS n_hit", "1 AS item_id", "2 AS spans"
    )
    result_df = find_contamination(
        docs_df,
        create_df(spark, items, "benchmark"),
        window=4,
        automaton_bytes=automaton_bytes,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        compute_expected_contamination(rows, items, 4)
    )


def test_multiple_automata_materialize_only_deduplicated_matches(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    items = [(n, f"item {n}") for n in range(6)]
    rows = [
        (n, " ".join(text for _, text in items) if n % 3 == 0 else f"clean {n}")
        for n in range(90)
    ]
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, "benchmark"), automaton_bytes=15
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        compute_expected_contamination(rows, items)
    )
    assert materialized_dfs and all(
        df.count() <= 1 and "text" not in df.columns for df in materialized_dfs
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 Née: WHAT  is...\nthe answer? It is forty-two."
    items_df = spark.sql(
        "SELECT 'q1' AS item_id, 'What is the answer' AS question, 'Forty two' AS answer"
    )
    result_df = find_contamination(
        create_df(spark, [(1, text)]),
        items_df,
        window=3,
        item_text_cols=["question", "answer"],
    )
    assert [text[start:end] for start, end in result_df.first().spans] == [
        "WHAT  is...\nthe answer",
        "forty-two",
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_five_percent_threshold_is_inclusive_and_matches_do_not_cross_documents(spark):
    rows = [
        (1, "x y" + " w" * 38),
        (2, "x y" + " w" * 39),
        (3, "w x"),
        (4, "y w"),
        (5, "wx yw"),
    ]
    result_df = find_contamination(
        create_df(spark, rows).coalesce(1), create_df(spark, [(1, "x y")], "benchmark")
    )
    expected = [
        (1, 2, True),
        (2, 2, False),
        (3, 0, False),
        (4, 0, False),
        (5, 0, False),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_hit", "contaminated") == expected


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_df(spark, [(1, "a b"), (2, None)]), create_df(spark, [], "benchmark")
    )
    assert collect_sorted_rows(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(0, 0, [], False), (2, 0, [], False)]
