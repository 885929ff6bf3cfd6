"""Quality rules based on simple text statistics and a likelihood ratio between trusted text and the raw corpus.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), averaged per n-gram and compared with a fixed threshold instead of used for sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.llm.arrays import (
    byte_lookup_table,
    to_byte_buffers,
    iter_slices,
    value_counts,
)
from eventweir.llm.frames import text_of, with_kernel_columns
from eventweir.llm.words import Words, hashed_ngrams, split_words
from eventweir.session import run_concurrently

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    log_ratio DOUBLE"""


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log-likelihood ratio of trusted to raw text for each of 2 ** `bits` n-gram hash buckets."""

    log_ratios: np.ndarray
    longest_ngram: int
    bits: int


def fit_likelihood_ratio(
    raw: DataFrame,
    trusted: DataFrame,
    longest_ngram: int = 2,
    bits: int = 16,
    prior_per_bucket: float = 1.0,
    text_col: str = "text",
) -> LikelihoodRatio:
    """Fit multinomials to the hashed n-grams of the raw and trusted corpora and return their log ratio.

    The trusted distribution is smoothed towards the raw one with `prior_per_bucket` pseudocounts per bucket,
    so a small trusted corpus gives log ratios near 0 rather than noise, and an empty one gives exactly 0.
    """
    raw_counts, trusted_counts = run_concurrently(
        raw.sparkSession,
        lambda: _bucket_counts(raw.select(text_of(text_col)), longest_ngram, bits),
        lambda: _bucket_counts(trusted.select(text_of(text_col)), longest_ngram, bits),
    )
    prior = prior_per_bucket * 2**bits
    raw_probs = (raw_counts + prior_per_bucket) / (raw_counts.sum() + prior)
    trusted_probs = (trusted_counts + prior * raw_probs) / (
        trusted_counts.sum() + prior
    )
    return LikelihoodRatio(np.log(trusted_probs / raw_probs), longest_ngram, bits)


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Compute quality metrics on each full text and flag the rows to keep, without a shuffle. Adds these columns:

    - `n_words` (split on ASCII whitespace), `word_chars` (their code points) and `n_symbols` (count of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `log_ratio`: the mean log-likelihood ratio of the n-grams, or 0 if there are none;
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated;
    - `kept`: not `base_failed`, and a `log_ratio` of at least `min_log_ratio`.

    All metrics are 0 for a null or empty text, so it fails the minimum word count.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    longest_ngram = model.longest_ngram
    bits = model.bits

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        rows, buckets = map(
            np.concatenate, zip(*hashed_ngrams(words, longest_ngram, bits))
        )
        ngram_counts = np.bincount(rows, minlength=len(texts))
        log_ratio = np.bincount(
            rows, broadcast_ratios.value[buckets], len(texts)
        ) / ngram_counts.clip(1)
        word_chars = np.bincount(
            words.rows,
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids],
            len(texts),
        )
        counts = [
            words.per_text,
            word_chars,
            _symbols(texts),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ]
        return [*(count.astype(np.int64) for count in counts), log_ratio]

    with_metrics = with_kernel_columns(
        docs, text_of(text_col), lambda: compute_metrics, _METRICS_SCHEMA
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    flagged = with_metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
    )


def _bucket_counts(texts: DataFrame, longest_ngram: int, bits: int) -> np.ndarray:
    """Count the n-grams in each hash bucket. Each task pre-aggregates and shuffles at most one row per bucket."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch[0])):
            for _, buckets in hashed_ngrams(split_words(chunk), longest_ngram, bits):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_ngrams, "bucket BIGINT, ngrams BIGINT")
    sums = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    totals = np.zeros(2**bits)
    totals[sums["bucket"].to_numpy()] = sums["ngrams"].to_numpy()
    return totals


def _symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_SYMBOLS[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    ids = lines.indices.to_numpy()
    n_distinct = len(lines.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys, counts = value_counts(
        (pc.list_parent_indices(line_lists).to_numpy() * n_distinct + ids)[
            has_word[ids]
        ]
    )
    return np.bincount(keys // n_distinct, counts - 1, len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.within_one_text(_REPEAT_WINDOW))
    # Dictionary-encode the windows after each word to keep their codes collision-free and within 64 bits.
    codes = words.rows[starts]
    for offset in range(_REPEAT_WINDOW):
        extended = (
            codes.astype(np.int64) * len(words.vocabulary) + words.ids[starts + offset]
        )
        codes = pa.array(extended).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(codes)[codes] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.per_text))
