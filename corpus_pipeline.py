"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Each
result is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only reruns
tasks from the current stage.

All stages treat null text as empty, return no rows for empty input, and pass through columns other
than `doc_id` and `text` regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from eventweir.llm.classifier import score_quality, train_classifier
from eventweir.llm.decontamination import find_contamination
from eventweir.llm.frames import column
from eventweir.llm.inputs import (
    IS_HELD_OUT,
    PIECE_MODEL,
    read_corpus_table,
    read_texts,
    tokenizer_file,
)
from eventweir.llm.jaccard import drop_near_duplicates
from eventweir.llm.pieces import encode_pieces
from eventweir.llm.secrets import find_secrets, redact_secrets
from eventweir.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset. Keep all if there are no labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    scored_df = score_quality(
        _rename_to_positional(docs), train_classifier(docs, labels)
    )
    return _restore_column_names(scored_df.where("predicted = 1"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    flagged_df = find_contamination(
        _rename_to_positional(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.where("NOT contaminated"), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder, keeping every document. Recompute `n_chars` for redacted rows."""
    redacted_df = redact_secrets(find_secrets(_rename_to_positional(docs)))
    if "n_chars" in docs.columns:
        n_chars_col = f"_{docs.columns.index('n_chars')}"
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            n_chars_col, when(size("secrets") > 0, length).otherwise(col(n_chars_col))
        )
    return _restore_column_names(redacted_df, docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding or overwriting the `n_tokens`, `ids` and byte `offsets` columns."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final result."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _rename_to_positional(docs: DataFrame) -> DataFrame:
    """Rename all columns except `text` by position to avoid collisions with operator output columns."""
    return docs.toDF(*_positional_names(docs))


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*map(column, _positional_names(docs))).toDF(*docs.columns)


def _positional_names(docs: DataFrame) -> list[str]:
    return [
        name if name == "text" else f"_{position}"
        for position, name in enumerate(docs.columns)
    ]
