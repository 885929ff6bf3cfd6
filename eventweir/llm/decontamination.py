"""Detect benchmark contamination in documents with an Aho-Corasick automaton over normalised words."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, octet_length, sha2, unhex
from pyspark.sql.types import StructType

from eventweir.llm.arrays import (
    from_byte_buffers,
    byte_lookup_table,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
)
from eventweir.llm.frames import column, text_of, apply_arrow_kernel
from eventweir.llm.spans import merge_overlapping_spans
from eventweir.operators.relational import union_by_name, summarize
from eventweir.sources.scratch import materialize

_WORD_BYTES = byte_lookup_table(
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)]
)
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_FINDINGS_SCHEMA = f"n_words BIGINT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}, word_spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 1024**2,
) -> DataFrame:
    """Find all matches of benchmark n-grams of `window` words. Shorter items must match in full.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. N-grams are
    built separately for each of `item_text_cols`, such as a question and its answer. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the distinct ids of the matched items, as sorted strings;
    - `spans`: the code point offsets of the matches in the original text, with overlaps merged;
    - `contaminated`: true if there is a match and at least `min_hit_percent` of the words are covered.

    Null and empty texts have no words in either input. Items with a null id match but are left out of `item_ids`.

    The documents are scanned once without a shuffle. An automaton uses about 200 times the memory of
    its text, so a benchmark larger than `automaton_bytes` is split into chunks, with one scan per chunk.
    The extra scans materialize only their hits, which are joined back to the documents once.
    """
    findings_col = f"_{uuid4().hex}"
    text = text_of(text_col)
    texts = explode(array(*map(text_of, item_text_cols))).alias("text")
    items = benchmark.select(
        column(item_id_col).cast("string").alias("item_id"), texts
    ).distinct()
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    scans = (
        apply_arrow_kernel(text, partial(_NgramScanner, chunk, window), schema)
        for chunk in _broadcast_item_chunks(items, automaton_bytes)
    )
    scanned = docs.withColumn(findings_col, next(scans))
    digest = unhex(sha2(text, 256))
    if extra_hits := [_materialize_hits(docs, digest, scan) for scan in scans]:
        scanned = _merge_hits(scanned, findings_col, digest, union_by_name(extra_hits))
    new_columns = {
        "n_words": f"{findings_col}.n_words",
        "n_hit": f"aggregate({findings_col}.word_spans, 0L, (_words, _span) -> _words + _span.end - _span.start)",
        "item_ids": f"sort_array({findings_col}.item_ids)",
        "spans": f"{findings_col}.spans",
    }
    annotated = scanned.withColumns(
        {name: expr(value) for name, value in new_columns.items()}
    ).drop(findings_col)
    return annotated.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def _broadcast_item_chunks(items: DataFrame, chunk_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items as Arrow tables of up to about `chunk_bytes` each. Always yields at least one."""
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_chunks = -(-total_bytes // chunk_bytes)
    for chunk_id in range(num_chunks):
        table = items.where(
            f"pmod(xxhash64(item_id, text), {num_chunks}) = {chunk_id}"
        ).toArrow()
        yield items.sparkSession.sparkContext.broadcast(table)


def _materialize_hits(docs: DataFrame, digest: Column, scan: Column) -> DataFrame:
    """Materialize the scan results that contain a match, deduplicated by text digest."""
    hits = docs.select(digest.alias("digest"), scan.alias("findings")).where(
        "size(findings.spans) > 0"
    )
    return materialize(hits.dropDuplicates(["digest"]))


def _merge_hits(
    scanned: DataFrame, findings_col: str, digest: Column, hits: DataFrame
) -> DataFrame:
    """Merge `hits` into `findings_col`. `hits` has at most one row per text per scan."""
    join_key = f"{findings_col}_digest"
    scans_col = f"{findings_col}_scans"
    hits_by_digest = materialize(
        summarize(
            hits, [f"digest AS {join_key}"], f"collect_list(findings) AS {scans_col}"
        )
    )
    joined = scanned.join(hits_by_digest, digest == col(join_key), "left")
    combined = joined.withColumn(
        scans_col, expr(f"array({findings_col}) || coalesce({scans_col}, array())")
    )
    return combined.withColumn(findings_col, expr(_combine_scans(scans_col))).drop(
        join_key, scans_col
    )


def _combine_scans(scans: str) -> str:
    return f"""named_struct('n_words', {scans}[0].n_words, 'item_ids', array_distinct(flatten({scans}.item_ids)),
        'spans', {merge_overlapping_spans(f"flatten({scans}.spans)")}, 'word_spans', {merge_overlapping_spans(f"flatten({scans}.word_spans)")})"""


class _NormalisedWords(NamedTuple):
    """The words in a batch of texts, their start and end byte offsets, and the index of each text's first word."""

    words: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def _normalise(texts: pa.Array) -> _NormalisedWords:
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    in_word = _WORD_BYTES[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = from_byte_buffers(data[in_word], lengths_to_offsets(ends - starts))
    return _NormalisedWords(words, starts, ends, np.searchsorted(starts, offsets))


class _NgramScanner:
    """Matches texts against all n-grams of a chunk of benchmark items with an Aho-Corasick automaton.

    Each word is encoded as two symbols, the digits of its index in the items' vocabulary. This encoding
    is exact, keeps matches on word boundaries, and needs a third of the states of a character-level one.
    """

    def __init__(self, items: Broadcast, window: int):
        normalised = _normalise(items.value["text"].combine_chunks())
        self.vocabulary = pc.unique(normalised.words)
        self.base = math.isqrt(len(self.vocabulary)) + 1
        encoded = self._spell(normalised.words)
        bounds = (2 * normalised.firsts).tolist()
        item_ids_by_ngram = defaultdict(set)
        for item_id, start, stop in zip(
            items.value["item_id"].to_pylist(), bounds, bounds[1:]
        ):
            length = min(2 * window, stop - start)
            for offset in range(start, stop - length + 1, 2) if length else ():
                item_ids_by_ngram[encoded[offset : offset + length]].add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, symbols in enumerate(item_ids_by_ngram):
            self.automaton.add_word(symbols, ngram_id)
        self.automaton.make_automaton()
        self.lengths = np.array(
            [len(symbols) // 2 for symbols in item_ids_by_ngram], np.int64
        )
        self.owners = [
            tuple(item_ids - {None}) for item_ids in item_ids_by_ngram.values()
        ]

    def __call__(self, texts: pa.Array) -> list:
        _, byte_starts, byte_ends, word_offsets = normalised = _normalise(texts)
        rows, starts, ends, ngram_ids = self._occurrences(normalised)
        item_ids = [set() for _ in range(len(texts))]
        for row, ngram_id in set(zip(rows.tolist(), ngram_ids.tolist())):
            item_ids[row].update(self.owners[ngram_id])

        group_starts = np.flatnonzero(
            starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
        )
        rows = rows[group_starts]
        starts = starts[group_starts]
        ends = np.maximum.reduceat(ends, group_starts)
        data, offsets = to_byte_buffers(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [byte_starts[starts], byte_ends[ends - 1], offsets[rows]]
        )
        code_point_offsets = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        list_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

        def build_spans(
            start: np.ndarray, end: np.ndarray, origin: np.ndarray
        ) -> pa.Array:
            return list_array(
                pa.StructArray.from_arrays(
                    [start - origin, end - origin], ["start", "end"]
                ),
                list_offsets,
            )

        item_id_lists = pa.array(map(list, item_ids), pa.list_(pa.string()))
        return [
            np.diff(word_offsets),
            item_id_lists,
            build_spans(*code_point_offsets),
            build_spans(starts, ends, word_offsets[rows]),
        ]

    def _spell(self, words: pa.Array) -> str:
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        high, low = np.divmod(word_ids, self.base)
        return (
            np.stack([high + 1, low + 1 + self.base], axis=1)
            .astype("<u2")
            .tobytes()
            .decode("utf-16-le")
        )

    def _occurrences(self, texts: _NormalisedWords) -> np.ndarray:
        """Return the row, start and end word index, and n-gram id of each match within one text, sorted by start."""
        matches = self.automaton.iter(self._spell(texts.words)) if self.owners else ()
        last_symbols, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = last_symbols // 2 + 1
        starts = ends - self.lengths[ngram_ids]
        rows = np.searchsorted(texts.firsts, ends) - 1
        valid_indices = np.flatnonzero(starts >= texts.firsts[rows])
        return np.stack([rows, starts, ends, ngram_ids])[
            :, valid_indices[np.argsort(starts[valid_indices])]
        ]
