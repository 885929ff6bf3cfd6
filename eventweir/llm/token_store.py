"""A tokenized corpus on shared storage: bit- or byte-plane files of token ids in document order, plus a manifest.

Tasks write the data files and Spark commits the manifest, so only a complete store has a
manifest, and orphaned files from failed tasks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, xxhash64

from eventweir.llm.arrays import (
    SLICE_SIZE,
    list_array,
    lengths_to_offsets,
    packed_ids,
    iter_rows,
    run_starts,
    iter_slices,
)
from eventweir.llm.fragments import broadcast_model, cached_model_loader
from eventweir.llm.frames import (
    column,
    freeing_shuffles,
    estimate_num_partitions,
    text_of,
)
from eventweir.llm.plane_format import Layout, PlaneReader, PlaneWriter
from eventweir.llm.task_files import AtomicFile, open_file
from eventweir.llm.text_encoder import TextEncoder
from eventweir.sources.files import Folder

_MANIFEST_SCHEMA = (
    "part BIGINT, file STRING, n_documents BIGINT, n_ids BIGINT, n_bytes BIGINT"
)
_ROW_OVERHEAD = 64
_BYTES_PER_LOOKUP = 2 * SLICE_SIZE


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = 65_536,
    level: int = 1,
    file_text_bytes: int = 80 * 1024**2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and write the token ids in ascending order of the integer `id_col`.

    `tokenizer_path` is a `tokenizers` JSON file; no special tokens are added. Each output file covers
    about `file_text_bytes` of text, in blocks of `block_ids` ids split into 1- or 8-bit planes and
    compressed with zstandard at `level`. Fails if the folder already contains a store. Returns the manifest.

    Null or empty text encodes to just `end_id`. Null document ids sort last, rows with duplicate ids are kept
    and ordered by text hash, and other columns are ignored. Empty input produces a store with no data files.
    """
    if plane_bits not in (1, 8) or block_ids < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "plane_bits must be 1 or 8, block_ids positive, and end_id a 31-bit number"
        )
    spark = docs.sparkSession
    location = Folder(spark, folder).path
    model = broadcast_model(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_model_loader(model, TextEncoder)
        partition_id = TaskContext.get().partitionId()
        layout = Layout(
            block_ids, max(encoder.highest_id, end_id).bit_length(), plane_bits
        )
        with AtomicFile(location) as file:
            writer = PlaneWriter(file, layout, level)
            for batch in batches:
                doc_ids = batch["doc_id"]
                for texts in iter_slices(batch["text"], _BYTES_PER_LOOKUP):
                    ids, offsets = encoder(texts)
                    writer.add(
                        doc_ids[: len(texts)],
                        np.insert(ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
                    doc_ids = doc_ids[len(texts) :]
            if writer.n_documents:
                writer.finish()
                filename = file.publish(
                    f"tokens-{partition_id:06d}-{file.checksum}.planes"
                )
                counts = {
                    "n_documents": writer.n_documents,
                    "n_ids": writer.n_ids,
                    "n_bytes": file.size,
                }
                yield pa.RecordBatch.from_pylist(
                    [{"part": partition_id, "file": filename, **counts}]
                )

    input_df = docs.select(
        column(id_col).cast("bigint").alias("doc_id"), text_of(text_col).alias("text")
    )
    num_files = estimate_num_partitions(
        input_df, octet_length("text") + _ROW_OVERHEAD, file_text_bytes
    )
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    sorted_df = input_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with freeing_shuffles(spark):
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{location}/manifest"
        )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per data file in the store, with its global token offset as `start`."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return files.selectExpr("*", "sum(n_ids) OVER (ORDER BY part) - n_ids AS start")


def read_token_store(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`, including the end token.

    `ids` is an array, or a binary of little-endian unsigned 32-bit integers if `packed` is set.
    """
    location = Folder(spark, folder).path
    build_ids_column = packed_ids if packed else list_array

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            with open_file(f"{location}/{entry['file']}") as file:
                reader = PlaneReader(file)
                offsets = lengths_to_offsets(reader.n_tokens)
                for start_row, end_row in pairwise(
                    [*run_starts(offsets[:-1] // SLICE_SIZE), len(reader.n_tokens)]
                ):
                    bounds = offsets[start_row : end_row + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start_row:end_row],
                            "start": entry["start"] + bounds[:-1],
                            "n_tokens": reader.n_tokens[start_row:end_row],
                            "ids": build_ids_column(
                                reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                            ),
                        }
                    )

    manifest = read_manifest(spark, location)
    files = manifest.select("file", "start").repartition(max(manifest.count(), 1))
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    return files.mapInArrow(
        read_partition, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    )
