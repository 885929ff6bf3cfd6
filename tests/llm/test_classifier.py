import zlib

import numpy as np
import pytest

from eventweir.llm.classifier import TrainingConfig, score_quality, train_classifier
from tests.llm.corpus import (
    make_edge_case_documents,
    create_df,
    get_physical_plan,
    generate_prose,
    collect_sorted_rows,
    sample,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_low_quality_text(seed, num_words):
    # Synthetic prose, deliberately corrupted.
    return generate_prose(seed, num_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (n, generate_prose(n, 80) if n % 2 else generate_low_quality_text(n, 80))
        for n in range(60)
    ]
    return create_df(spark, docs), create_df(
        spark, [(n, n % 2) for n in range(60)], "labels"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples)


def test_single_update_matches_ftrl_proximal_formula(spark):
    config = TrainingConfig(epochs=1, alpha=0.5, beta=1.0, l1=0.1, l2=2.0)
    fitted_model = train_classifier(
        create_df(spark, [(1, "")]), create_df(spark, [(1, 1)], "labels"), config
    )
    assert fitted_model.weights[-1] == pytest.approx(
        (0.5 - 0.1) / ((1.0 + 0.5) / 0.5 + 2.0)
    )
    assert np.count_nonzero(fitted_model.weights) == 1


def test_averaged_model_is_independent_of_input_partitioning(spark, examples):
    docs_df, labels_df = examples
    config = TrainingConfig(examples_per_task=15)
    fitted_model = train_classifier(docs_df, labels_df, config)
    refitted_model = train_classifier(
        docs_df.repartition(7), labels_df.repartition(3), config
    )
    assert np.array_equal(fitted_model.weights, refitted_model.weights)
    holdout_df = create_df(
        spark, [(0, generate_low_quality_text(100, 80)), (1, generate_prose(101, 80))]
    )
    assert collect_sorted_rows(
        score_quality(holdout_df, fitted_model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_scoring_does_not_truncate_long_text(spark, model):
    docs_df = create_df(
        spark,
        [
            (0, generate_prose(1, 2_000) + " " + generate_low_quality_text(2, 200_000)),
            (1, generate_prose(1, 200_000)),
        ],
    )
    assert collect_sorted_rows(
        score_quality(docs_df, model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_scores_edge_case_rows_and_overwrites_conflicting_columns(spark, model):
    rows = make_edge_case_documents()
    scored_df = score_quality(
        create_df(spark, rows).selectExpr(
            "*", "'x' AS score", "7 AS label", "8 AS `a.b`"
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score", "label", "a.b", "predicted"]
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = collect_sorted_rows(scored_df, "text", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[None]
        == dict(scores)[""]
        == pytest.approx(1 / (1 + np.exp(-model.weights[-1])))
    )


def test_null_and_conflicting_labels_do_not_affect_model(spark):
    docs_df = create_df(spark, [(1, "a b"), (2, "c d"), (None, "e")])
    fitted_model = train_classifier(
        docs_df, create_df(spark, [(1, 0), (1, 1), (2, None), (None, 1)], "labels")
    )
    assert set(
        collect_sorted_rows(score_quality(docs_df, fitted_model), "score", "predicted")
    ) == {(0.5, 1)}
