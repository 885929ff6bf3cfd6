"""Rank each document's shingles by corpus-wide document frequency, rarest first.

Documents are hash-partitioned into blocks, and shingles into the same number of buckets. Each block
pre-aggregates its shingle counts into one packed row per bucket; each bucket sums them and emits one row
per block. A shingle in every document thus shuffles one entry per block, and any other about four bytes.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    run_starts,
    iter_slices,
    value_counts,
)
from eventweir.llm.frames import estimate_num_partitions, with_kernel_columns
from eventweir.llm.prefix_filter import prefix_lengths
from eventweir.llm.words import shingle_sets

_ROW_OVERHEAD = 64
_FREQUENCY_BINS_PER_DOUBLING = 6
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "tokens": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_indexed": pa.int32(),
    }
)


def ranked_sets(
    docs: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return `n_shingles` for each (`doc_id`, `text`) row, plus the similarity join columns if it could match.

    A shingle's token is one byte of quantized document frequency followed by 56 bits of its hash.
    `tokens` packs them in ascending order, excluding those unique to the document. `prefix` lists the
    leading tokens, of which `n_indexed` are used to match larger sets. Identical sets have the same
    `fingerprint`. These columns are null if too few shingles are shared to reach `threshold`.
    """
    num_blocks = estimate_num_partitions(
        docs, octet_length("text") + _ROW_OVERHEAD, block_bytes
    )

    def group_by_block():
        return docs.selectExpr(
            f"pmod(xxhash64(doc_id, text), {num_blocks}) AS block", "doc_id", "text"
        ).groupBy("block")

    def count_shingles(block):
        return _count_block(block, n, num_blocks)

    def rank_shingles(block, frequencies):
        return _rank_block(block, frequencies, n, threshold)

    counts = group_by_block().applyInArrow(
        count_shingles, "bucket BIGINT, sender BIGINT, keys BINARY, counts BINARY"
    )
    freq_bins = counts.groupBy("bucket").applyInArrow(
        _quantize_bucket_counts, "bucket BIGINT, sender BIGINT, grades BINARY"
    )
    return (
        group_by_block()
        .cogroup(freq_bins.groupBy("sender"))
        .applyInArrow(rank_shingles, from_arrow_schema(_SETS_SCHEMA))
    )


def set_sizes(docs: DataFrame, n: int) -> DataFrame:
    """Compute only `n_shingles` for each (`doc_id`, `text`) row, without a shuffle."""

    def count_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [np.fromiter(map(len, shingle_sets(texts, n)), np.int64)]

    return with_kernel_columns(
        docs, col("text"), lambda: count_shingles, "n_shingles BIGINT"
    ).select("doc_id", "n_shingles")


def _shingle_block(block: pa.Table, n: int) -> list[np.ndarray]:
    return [
        shingles
        for texts in iter_slices(block["text"])
        for shingles in shingle_sets(texts, n)
    ]


def _count_block(block: pa.Table, n: int, buckets: int) -> pa.Table:
    """Count a block's shingles, bucketed by the high 32 bits of the hash and keyed by the low 32 bits.

    Key collisions overestimate frequencies, which adds work but never drops a matching pair.
    """
    hashes, counts = value_counts(np.concatenate(_shingle_block(block, n)))
    bucket_ids = ((hashes >> 32) * buckets >> 32).view(np.int64)
    starts = run_starts(bucket_ids)
    offsets = 4 * np.append(starts, len(hashes))
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "sender": np.full(len(starts), block["block"][0].as_py()),
            "keys": from_byte_buffers(hashes.astype("<u4").view(np.uint8), offsets),
            "counts": from_byte_buffers(counts.astype("<u4").view(np.uint8), offsets),
        }
    )


def _quantize_bucket_counts(bucket):
    """Map each key's total count to a log-scale frequency bin. Only a count of 1 maps to bin 0."""
    keys, offsets = to_byte_buffers(bucket["keys"].combine_chunks())
    counts, _ = to_byte_buffers(bucket["counts"].combine_chunks())
    # Sorting keys packed with their indices is several times faster than argsort.
    indexed_keys = np.sort(
        keys.view("<u4").astype(np.uint64) << 32
        | np.arange(len(keys) // 4, dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts = run_starts(indexed_keys >> 32)
    totals = np.add.reduceat(counts.view("<u4")[order], starts, dtype=np.int64)
    key_bins = (
        np.ceil(_FREQUENCY_BINS_PER_DOUBLING * np.log2(totals))
        .clip(0, 255)
        .astype(np.uint8)
    )
    freq_bins = np.empty(len(order), np.uint8)
    freq_bins[order] = np.repeat(key_bins, np.diff(starts, append=len(order)))
    return bucket.select(["bucket", "sender"]).append_column(
        "grades", from_byte_buffers(freq_bins, offsets // 4)
    )


def _rank_block(
    block: pa.Table, frequencies: pa.Table, n: int, threshold: Fraction
) -> pa.Table:
    doc_shingles = _shingle_block(block, n)
    hashes, _ = value_counts(np.concatenate(doc_shingles))
    freq_bins = np.frombuffer(
        b"".join(frequencies.sort_by("bucket")["grades"].to_pylist()), np.uint8
    )
    shared_hashes = hashes[freq_bins > 0]
    shared_tokens = (
        freq_bins[freq_bins > 0].astype(np.uint64) << 56 | shared_hashes >> 8
    )
    # A lookup table on the high bits of the shared hashes prunes most documents without a binary search.
    maybe_shared = np.zeros(2**24, bool)
    maybe_shared[shared_hashes >> 40] = True
    rows = []
    for doc_id, shingles in zip(block["doc_id"].to_pylist(), doc_shingles):
        rows.append({"doc_id": doc_id, "n_shingles": len(shingles)})
        candidates = shingles[maybe_shared[shingles >> 40]]
        if doc_id is None or len(candidates) < max(
            math.ceil(threshold * len(shingles)), 1
        ):
            continue
        positions = np.searchsorted(shared_hashes, candidates) % len(shared_hashes)
        tokens = np.sort(
            shared_tokens[positions[shared_hashes[positions] == candidates]]
        )
        probe_length, index_length = prefix_lengths(
            len(tokens), len(shingles), threshold
        )
        if probe_length:
            rows[-1] |= {
                "fingerprint": xxhash.xxh3_128_digest(shingles),
                "tokens": tokens.astype("<u8").tobytes(),
                "prefix": tokens[:probe_length].view(np.int64),
                "n_indexed": int(index_length),
            }
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)
