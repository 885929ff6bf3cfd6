"""Table readers and tokenizer path resolution for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventweir.sources.inputs import Inputs, repartition_small_input, resolve_input_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Hold out 20% of the documents from training to evaluate the classifier.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def read_corpus_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    return spark.read.parquet(resolve_input_path(inputs, table))


def read_texts(
    spark: SparkSession, inputs: Inputs, table: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-text processing, repartitioning so that even one small file uses all cores."""
    return repartition_small_input(
        read_corpus_table(spark, inputs, table), resolve_input_path(inputs, table)
    )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
