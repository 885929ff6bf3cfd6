"""NumPy and Arrow utilities for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels use tens of bytes of memory per byte of text, so batches are processed in slices.
SLICE_SIZE = 1024**2


def iter_slices(
    values: pa.Array | pa.ChunkedArray, size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes or list elements, without splitting a text or list."""
    for chunk in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        lengths = (
            pc.list_value_length(chunk)
            if pa.types.is_list(chunk.type)
            else pc.binary_length(chunk)
        )
        slice_starts = run_starts(lengths_to_offsets(lengths.to_numpy())[:-1] // size)
        for start, stop in pairwise([*slice_starts.tolist(), len(chunk)]):
            yield chunk[start:stop]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to Arrow-style offsets: the start of each item, then the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges given by `starts` and `lengths` into one index array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return positions


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their offsets. `texts` must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of ids into a binary value of little-endian unsigned 32-bit integers."""
    return from_byte_buffers(ids.astype("<u4").view(np.uint8), 4 * offsets)


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    """Yield rows as dictionaries, converting only `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
