import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from eventweir.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from eventweir.llm.words import hashed_ngrams, split_words
from tests.llm.corpus import (
    make_edge_case_documents,
    create_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    sample,
    generate_random_strings,
    words_of,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_on_edge_case_rows(either_spark):
    rows = make_edge_case_documents(
        *generate_random_strings(
            ["a ", "A ", "b ", "\n", "\r\n", "#", "é|", "\t"], 300, 90
        )
    )
    docs_df = create_df(either_spark, rows).selectExpr(
        "*", "'x' AS n_words", "1 AS kept", "2 AS bucket"
    )
    scored_df = apply_quality_rules(
        docs_df, fit_likelihood_ratio(docs_df, docs_df.limit(0))
    )
    assert collect_sorted_rows(scored_df, *COUNT_COLUMNS) == sort_rows(
        compute_expected_counts(*row) for row in rows
    )
    assert set(collect_sorted_rows(scored_df, "log_ratio", "base_failed", "kept")) == {
        (0.0, True, False),
        (0.0, False, True),
    }


def test_log_ratio_is_averaged_over_all_document_ngrams(spark):
    def hash_to_buckets(text):
        return np.concatenate(
            [
                buckets
                for _, buckets in hashed_ngrams(split_words(pa.array([text])), 2, 8)
            ]
        )

    rows = [
        (n, generate_prose(n, 30 * n).replace("the", "#" * (n % 2)))
        for n in range(1, 9)
    ]
    raw_counts, trusted_counts = (
        sum(np.bincount(hash_to_buckets(text), minlength=256) for _, text in subset)
        for subset in (rows, rows[:3])
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + 256)
    log_ratios = np.log(
        (trusted_counts + 256 * raw_probs) / (trusted_counts.sum() + 256)
    ) - np.log(raw_probs)
    docs_df = create_df(spark, rows).repartition(3)
    scored_df = apply_quality_rules(
        docs_df, fit_likelihood_ratio(docs_df, docs_df.where("doc_id <= 3"), bits=8)
    )
    expected = {
        doc_id: log_ratios[hash_to_buckets(text)].mean() for doc_id, text in rows
    }
    assert dict(collect_sorted_rows(scored_df, "doc_id", "log_ratio")) == pytest.approx(
        expected
    )
