"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventweir.llm.arrays import to_byte_buffers, lengths_to_offsets, run_starts

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word shapes map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; punctuation is unchanged.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPES[list(string.digits.encode())] = ord("0")


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order. Word i is `vocabulary[ids[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def shapes(self) -> np.ndarray:
        """Hash the shapes of each word's first, middle and last bytes, plus whether it repeats the previous word."""
        data, offsets = to_byte_buffers(self.vocabulary)
        byte_shapes = _BYTE_SHAPES[np.append(data, np.uint8(0))]
        first, last = offsets[:-1], offsets[1:] - 1
        shapes = (
            byte_shapes[first] << 24
            | byte_shapes[(first + last) // 2] << 16
            | byte_shapes[last] << 8
        )[self.ids]
        shapes[1:] |= (self.ids[1:] == self.ids[:-1]) & self.within_one_text(2)
        return _mix_hash(shapes)

    def within_one_text(self, n: int) -> np.ndarray:
        """Return a mask of the n-grams whose words all belong to the same text."""
        end_rows = self.rows[n - 1 :]
        return self.rows[: len(end_rows)] == end_rows


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, and tab through carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy())
    is_word = ids != pc.index(encoded.dictionary, "").as_py()
    ids, rows = ids[is_word], rows[is_word]
    return Words(encoded.dictionary, ids, rows, np.bincount(rows, minlength=len(texts)))


def hashed_ngrams(
    words: Words, max_n: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' row indices and hash buckets for each n up to `max_n`, first for words, then for word shapes."""
    for hashes in (words.hashes(), words.shapes()):
        for n in range(1, max_n + 1):
            in_same_text = words.within_one_text(n)
            yield words.rows[n - 1 :][in_same_text], (
                _ngram_hashes(hashes, n)[in_same_text] >> (64 - bits)
            ).view(np.int64)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `n`-word shingles, after ASCII lowercasing.

    A text with fewer than `n` words forms a single shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = _ngram_hashes(hashes, n)
    for start, stop in pairwise(lengths_to_offsets(words.per_text).tolist()):
        if stop - start < n:
            yield _ngram_hashes(hashes[start:stop], max(stop - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : stop - n + 1])
            yield sorted_shingles[run_starts(sorted_shingles)]


def _ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return _mix_hash(combined)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _ODD_MULTIPLIER
    return mixed
