"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re

import numpy as np

from eventweir.llm.arrays import concat_ranges

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's compiled rules: a double-array trie of byte strings, followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Each trie unit packs its incoming byte label, an end-of-rule flag and the offset of its children.
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte length of the longest match at each start (0 if none) and its replacement's offset and size.

        The trie traversal is vectorized over all starts and advances one byte per iteration.
        """
        match_lengths, repl_starts = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active):
            positions = starts[active] + depth
            next_bytes = data.take(positions, mode="clip")
            nodes = self._children[nodes] ^ next_bytes
            has_transition = (positions < len(data)) & (
                self._labels.take(nodes, mode="clip") == next_bytes
            )
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            match_lengths[active[is_terminal]] = depth
            repl_starts[active[is_terminal]] = self._values[
                self._children[nodes[is_terminal]]
            ]
        return (
            match_lengths,
            repl_starts,
            self._terminators[np.searchsorted(self._terminators, repl_starts)]
            - repl_starts,
        )


class Normaliser:
    """Applies a model's character map and whitespace rules. `protected` symbols are left unchanged."""

    def __init__(self, spec, protected: list[bytes], space_as_suffix: bool):
        self._map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )
        self._squeezes = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix
        self._space = SPACE_MARK if spec.escape_whitespaces else b" "
        self._space_as_suffix = space_as_suffix

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the offset in `text` of each output byte, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        if self._map or self._protected:
            data, source_offsets, content_start = self._rewrite(text, data)
        else:
            source_offsets = np.maximum.accumulate(
                np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
            )
            content_start = len(text) - len(text.lstrip(b" "))
        start = content_start if self._squeezes else 0
        if start == len(text):
            return b"", np.zeros(1, np.int32)
        if self._squeezes:
            data, source_offsets = _collapse_spaces(data, source_offsets)
        prefix = self._space if self._adds_space and not self._space_as_suffix else b""
        normalised = prefix + data.tobytes().replace(b" ", self._space)
        widths = np.concatenate(
            [[len(prefix)], (data == _SPACE) * np.uint8(len(self._space) - 1) + 1, [1]]
        )
        source_offsets = np.repeat(
            np.concatenate([[start], source_offsets, [len(text)]], dtype=np.int32),
            widths,
        )
        end = len(normalised)
        while self._squeezes and normalised.endswith(self._space, 0, end):
            end -= len(self._space)
        if self._adds_space and self._space_as_suffix:
            return normalised[:end] + self._space, np.pad(
                source_offsets[: end + 1], (0, len(self._space)), "edge"
            )
        return normalised[:end], source_offsets[: end + 1]

    def _rewrite(
        self, text: bytes, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Replace leftmost-longest matches. Return the bytes, their source offsets and the end of leading spaces."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        rules = (
            self._map.longest_rules(data, starts)
            if self._map
            else np.zeros((3, len(starts)), np.int64)
        )
        match_lengths, repl_starts, repl_lengths = rules
        is_copy = match_lengths == 0
        match_lengths[is_copy] = widths[is_copy]
        for match in self._protected.finditer(text) if self._protected else ():
            index = np.searchsorted(starts, match.start())
            match_lengths[index], is_copy[index] = len(match[1]), True
        is_applied = np.ones(len(starts), bool)
        for index in np.flatnonzero(match_lengths > widths).tolist():
            if is_applied[index]:
                is_applied[
                    index
                    + 1 : np.searchsorted(starts, starts[index] + match_lengths[index])
                ] = False
        sizes = np.where(is_copy, match_lengths, repl_lengths) * is_applied
        positions = concat_ranges(np.where(is_copy, starts, repl_starts), sizes)
        copy_mask = np.repeat(is_copy, sizes)
        rewritten = data.take(positions, mode="clip")
        if self._map:
            rewritten[~copy_mask] = self._map.replacements[positions[~copy_mask]]
        source_offsets = np.repeat(starts, sizes).astype(np.int32)
        content_start = min(
            [
                *starts[is_applied & (sizes != 1)][:1],
                *source_offsets[rewritten != _SPACE][:1],
                len(text),
            ]
        )
        return rewritten, source_offsets, content_start


def _collapse_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop a replacement's leading spaces if they follow a space or the start of the text."""
    last_non_space = np.maximum.accumulate(
        np.where(data != _SPACE, np.arange(len(data)), -2)
    )
    keep_mask = last_non_space >= np.searchsorted(source_offsets, source_offsets) - 1
    return data[keep_mask], source_offsets[keep_mask]
