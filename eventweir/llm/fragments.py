"""Shared tokenizer utilities: model broadcasting, and a cache so that each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from eventweir.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

_MAX_MODEL_BYTES = 128 * 1024**2
_MAX_CACHE_BYTES = 12 * 1024**2
_BYTES_PER_CALL = 16 * 1024

# Flattened token ids and their list offsets; see `lengths_to_offsets`.
Encoded = tuple[np.ndarray, np.ndarray]


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file from the driver, so executors don't need a local copy."""
    if Path(path).stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer model")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def cached_model_loader(
    model: Broadcast, load: Callable[[bytes], Callable]
) -> Callable:
    """Load a broadcast model once per Python worker and cache it for the lifetime of the broadcast."""
    if not hasattr(model, "loaded"):
        model.loaded = load(model.value)
    return model.loaded


def flatten_token_ids(id_lists: Sequence[Sequence[int]]) -> Encoded:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets


class FragmentEncoder:
    """Encodes texts split at boundaries no token can cross, calling the tokenizer only for uncached fragments.

    Most words in a corpus repeat, so this is several times faster than encoding whole texts and gives
    the same ids. A full cache evicts its newer half, since the older half holds the frequent words.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], Encoded],
        remembered_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._encode = encode
        self._remembered_bytes = remembered_bytes
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = lengths_to_offsets([])

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> Encoded:
        """Encode the texts in `data`. `split_mask` marks the bytes at which a fragment may start."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_byte_buffers(data, boundaries).dictionary_encode()
        cache_indices = self._entries(fragments.dictionary)
        starts = self._offsets[cache_indices]
        stops = self._offsets[cache_indices + 1]
        indices = fragments.indices.to_numpy()
        lengths = (stops - starts)[indices]
        return (
            self._ids[concat_ranges(starts[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _entries(self, unique_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and inserting any cache misses."""
        while len(self._known) and self._known.nbytes > self._remembered_bytes:
            half = len(self._known) // 2
            self._known, self._offsets = self._known[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        match_indices = (
            pc.index_in(self._known, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_fragments = unique_fragments.take(misses)
        ids, offsets = [self._ids], [self._offsets]
        for chunk in iter_slices(new_fragments, _BYTES_PER_CALL):
            chunk_ids, chunk_offsets = self._encode(chunk)
            ids.append(chunk_ids)
            offsets.append(offsets[-1][-1] + chunk_offsets[1:])
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        return cache_indices
