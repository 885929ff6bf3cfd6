"""Candidate filtering and verification for the Jaccard join, over the bounded number of sets in one task.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). The threshold
is a fraction and all arithmetic uses integers, so pairs exactly at the threshold are included.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from eventweir.llm.arrays import lengths_to_offsets, concat_ranges

_SUFFIX_PARTS = 8


def required_overlap(size, other_size, threshold: Fraction):
    """Return the minimum overlap that two sets of these sizes need to reach the threshold."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


def prefix_lengths(n_tokens, size, threshold: Fraction):
    """Return the lengths of a set's probing prefix (for any match) and indexing prefix (for larger matches).

    Only `n_tokens` of the set's `size` elements are stored; the rest are the rarest and cannot match.
    """
    min_probe_overlap = -(-threshold.numerator * size // threshold.denominator)
    min_index_overlap = required_overlap(size, size, threshold)
    return np.maximum(n_tokens - min_probe_overlap + 1, 0), np.maximum(
        n_tokens - min_index_overlap + 1, 0
    )


class Candidates(NamedTuple):
    """Candidate matches for a set, with both sides' positions in `Tile.ranks` of each pair's first common token."""

    others: np.ndarray
    own_places: np.ndarray
    other_places: np.ndarray

    def where(self, selection) -> Candidates:
        return Candidates(
            self.others[selection],
            self.own_places[selection],
            self.other_places[selection],
        )


class Tile:
    """Sets of sorted tokens in ascending order of size, with an inverted index of their prefixes.

    A pair belongs to this tile only if its first common token is in `owned_tokens`.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        owned_tokens: np.ndarray,
        threshold: Fraction,
    ):
        lengths = np.array([len(tokens) for tokens in sets])
        vocabulary, self.ranks = np.unique(np.concatenate(sets), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), lengths)
        self.sizes = sizes
        self.threshold = threshold
        self.offsets = lengths_to_offsets(lengths)
        self.by_row = rows * len(vocabulary) + self.ranks
        self.is_owned = np.zeros(len(vocabulary), bool)
        self.is_owned[np.searchsorted(vocabulary, owned_tokens)] = True
        self.probed, index_lengths = prefix_lengths(lengths, sizes, threshold)
        positions = concat_ranges(self.offsets[:-1], index_lengths)
        self.postings = positions[np.argsort(self.ranks[positions], kind="stable")]
        self.posting_rows = rows[self.postings]
        self.by_token = self.ranks[self.postings] * len(sets) + self.posting_rows

    def candidates(self, row: int) -> Candidates:
        """Return the distinct sets before `row` that pass the prefix, length and positional filters."""
        prefix = self.offsets[row] + np.arange(self.probed[row])
        keys = self.ranks[prefix] * len(self.sizes)
        starts = np.searchsorted(self.by_token, keys)
        hits = concat_ranges(
            starts, np.searchsorted(self.by_token, keys + row) - starts
        )
        first_hit = np.full(row, len(self.postings))
        np.minimum.at(first_hit, self.posting_rows[hits], hits)
        other_rows = np.flatnonzero(first_hit < len(self.postings))
        other_positions = self.postings[first_hit[other_rows]]
        common_ranks = self.ranks[other_positions]
        own_positions = prefix[np.searchsorted(self.ranks[prefix], common_ranks)]

        passes_length_filter = (
            self.sizes[other_rows] * self.threshold.denominator
            >= self.sizes[row] * self.threshold.numerator
        )
        max_overlap = np.minimum(
            self.offsets[row + 1] - own_positions,
            self.offsets[other_rows + 1] - other_positions,
        )
        is_candidate = (
            self.is_owned[common_ranks]
            & passes_length_filter
            & (max_overlap >= self._required(row, other_rows))
        )
        return Candidates(other_rows, own_positions, other_positions).where(
            is_candidate
        )

    def verify(self, row: int, candidates: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that pass the suffix filter and meet the threshold, with their exact overlaps."""
        other_rows = candidates.others[
            self._suffix_bounds(row, candidates)
            >= self._required(row, candidates.others)
        ]
        is_member = np.zeros(len(self.is_owned), bool)
        is_member[self.ranks[self.offsets[row] : self.offsets[row + 1]]] = True
        lengths = self.offsets[other_rows + 1] - self.offsets[other_rows]
        matches = is_member[
            self.ranks[concat_ranges(self.offsets[other_rows], lengths)]
        ]
        overlaps = np.add.reduceat(
            matches, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_similar = overlaps >= self._required(row, other_rows)
        return other_rows[is_similar], overlaps[is_similar]

    def _required(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        return required_overlap(self.sizes[row], self.sizes[other_rows], self.threshold)

    def _suffix_bounds(self, row: int, candidates: Candidates) -> np.ndarray:
        """Return an upper bound on the overlap with each candidate.

        Both suffixes are split at the same pivots; corresponding segments overlap by at most the shorter one's length.
        """
        start, stop = self.offsets[row : row + 2]
        own_splits = (
            start + (stop - start) * np.arange(_SUFFIX_PARTS + 1) // _SUFFIX_PARTS
        )
        pivots = np.append(self.ranks[own_splits[:-1]], len(self.is_owned))
        other_splits = np.searchsorted(
            self.by_row, candidates.others[:, None] * len(self.is_owned) + pivots
        )
        own_lengths = np.diff(np.maximum(own_splits, candidates.own_places[:, None]))
        other_lengths = np.diff(
            np.maximum(other_splits, candidates.other_places[:, None])
        )
        return np.minimum(own_lengths, other_lengths).sum(axis=1)
