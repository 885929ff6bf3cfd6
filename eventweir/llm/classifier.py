"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Tasks
train on separate partitions of the examples, and Spark averages their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from eventweir.llm.arrays import iter_slices, value_counts
from eventweir.llm.frames import column, text_of, with_kernel_columns
from eventweir.llm.words import hashed_ngrams, split_words
from eventweir.sources.scratch import materialize_and_measure

# Weights are summed in fixed point at this resolution, so the model doesn't depend on summation order.
_WEIGHT_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    Training samples up to `max_examples` labelled ids, taking the lowest hashes, and each task trains
    on about `examples_per_task` of them. N-grams of up to `longest_ngram` words are hashed into
    2 ** `bits` features. `alpha` and `beta` set the learning rates, `l1` and `l2` the regularisation.
    """

    max_examples: int = 20_000
    examples_per_task: int = 1_000
    longest_ngram: int = 2
    bits: int = 18
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01


@dataclass(frozen=True)
class Classifier:
    """A trained model. `weights` holds 2 ** `bits` feature weights, followed by the intercept."""

    weights: np.ndarray
    longest_ngram: int
    bits: int


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Classifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels`, using only text features.

    Labels with a null id or value are ignored, and multiple labels for the same id are averaged.
    With no training examples, all weights are 0 and every text scores 0.5.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("id").agg(avg("label").alias("label"))
    sample, count = materialize_and_measure(
        mean_labels.orderBy(xxhash64("id"), "id").limit(config.max_examples)
    )
    num_partitions = max(-(-count // config.examples_per_task), 1)
    examples = docs.select(
        column(id_col).alias("id"), text_of(text_col).alias("text")
    ).join(broadcast(sample), "id")
    partitioned = examples.selectExpr(
        f"pmod(hash(id), {num_partitions}) AS share",
        "xxhash64(id, text) AS draw",
        "label",
        "text",
    )

    def fit_group(group):
        return _fit_partition(group.sort_by("draw"), config)

    partition_weights = (
        partitioned.distinct()
        .groupBy("share")
        .applyInArrow(fit_group, "feature BIGINT, units BIGINT")
    )
    sums = (
        partition_weights.groupBy("feature")
        .agg(F.sum("units").alias("units"))
        .toArrow()
    )
    weights = np.zeros(2**config.bits + 1)
    weights[sums["feature"].to_numpy()] = (
        sums["units"].to_numpy() * _WEIGHT_RESOLUTION / num_partitions
    )
    return Classifier(weights, config.longest_ngram, config.bits)


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1 for the full text, and `predicted`, 1 if `score` >= `threshold`.

    Null and empty texts are scored using only the intercept. No shuffle is required.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    longest_ngram = model.longest_ngram
    bits = model.bits

    def score(texts: pa.Array) -> list[np.ndarray]:
        rows, features, values = _sparse_vectors(texts, longest_ngram, bits)
        return [_sigmoid(np.bincount(rows, broadcast_weights.value[features] * values))]

    scored = with_kernel_columns(docs, text_of(text_col), lambda: score, "score DOUBLE")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sparse_vectors(
    texts: pa.Array, longest_ngram: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (row, feature, value) arrays sorted by row. Values are sqrt(n-gram frequency), 1 for the intercept."""
    words, feature_bits = split_words(texts), bits + 1
    ngram_keys = [
        rows << feature_bits | buckets
        for rows, buckets in hashed_ngrams(words, longest_ngram, bits)
    ]
    keys, counts = value_counts(
        np.concatenate([*ngram_keys, np.arange(len(texts)) << feature_bits | 2**bits])
    )
    rows = keys >> feature_bits
    features = keys & (2**feature_bits - 1)
    return (
        rows,
        features,
        np.where(
            features == 2**bits, 1.0, np.sqrt(counts / words.per_text.clip(1)[rows])
        ),
    )


def _iter_feature_vectors(
    texts: pa.ChunkedArray, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_slices(texts):
        rows, features, values = _sparse_vectors(
            chunk, config.longest_ngram, config.bits
        )
        for start, stop in pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1))):
            yield features[start:stop], values[start:stop]


def _fit_partition(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one partition of the examples and return the non-zero weights in fixed point."""
    vectors = list(_iter_feature_vectors(examples["text"], config))
    labels = examples["label"].to_numpy()
    linear_acc, squared_grad_acc = np.zeros((2, 2**config.bits + 1))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-config.l1, config.l1)
        return -soft_thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    for epoch in range(config.epochs):
        for index in np.random.default_rng(epoch).permutation(len(labels)):
            features, values = vectors[index]
            z, n = linear_acc[features], squared_grad_acc[features]
            sqrt_n = np.sqrt(n)
            weights = compute_weights(z, sqrt_n)
            gradient = (_sigmoid((weights * values).sum()) - labels[index]) * values
            n += gradient**2
            linear_acc[features] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / config.alpha * weights
            )
            squared_grad_acc[features] = n
    quantized = np.rint(
        compute_weights(linear_acc, np.sqrt(squared_grad_acc)) / _WEIGHT_RESOLUTION
    ).astype(np.int64)
    return pa.table(
        {"feature": np.flatnonzero(quantized), "units": quantized[quantized != 0]}
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
