"""Exact self-join of documents on the Jaccard similarity of their word shingles (no false negatives).

1. Shingles are sorted by ascending frequency, and documents with identical sets are deduplicated.
2. Sets are joined on their prefix shingles. Shingles are grouped by hub, the lowest document id with
   that shingle in its prefix, so a set is shuffled once per hub rather than once per shingle.
3. Tasks apply the length, positional and suffix filters and verify the remaining candidates. Each pair
   is verified once, in the group of its first common shingle.
4. Large groups are split into tiles. The first pass compares each tile only with itself and its
   neighbours in a binary tree, which is enough to connect a cluster of near-duplicates. The second
   pass runs the remaining comparisons for sets outside the group's largest component. This avoids
   enumerating all pairs within a component.

Shingles are compared by hashes of at least 56 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64

from eventweir.llm.arrays import iter_rows
from eventweir.llm.components import connected_components
from eventweir.llm.frames import KeySet, column, freeing_shuffles, text_of
from eventweir.llm.prefix_filter import Candidates, Tile
from eventweir.llm.shingle_ranks import ranked_sets, set_sizes
from eventweir.operators.relational import first_per_key, summarize
from eventweir.operators.skew import attach
from eventweir.sources.scratch import materialize, materialize_and_measure

# A set's weight is its shingle count plus this overhead, which bounds the number of short sets per tile.
_SET_OVERHEAD = 512
# Tiles with fewer sets than this would often fail to connect a cluster, deferring the work to the second pass.
_MIN_SETS_PER_TILE = 32
_TILE_PAIR_KEYS = ("hub", "low_tile", "high_tile")
_LINK_COLUMNS = ("left_id", "right_id", "n_common", "n_union")
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter
    text is a single shingle; a null or blank text has none and never matches. `block_bytes` (of text) and
    `tile_shingles` set roughly how much data a task holds at a time. They do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 8 * 1024**2
    tile_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Matches between representatives of distinct sets (`links`) and their exact duplicates (`copies`)."""

    links: DataFrame
    copies: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Ids must be integers. Rows with the same id are treated as one document with the matches of all its
    texts. A row with a null id has no matches and a null component. Other columns are ignored.
    """
    with freeing_shuffles(docs.sparkSession):
        join = _SimilarityJoin(docs, similarity, id_col, text_col)
        components = connected_components(
            join.merges(join.first_meetings()).union(join.copies())
        )
        if join.has_cut_groups:
            merge_edges, n_edges = materialize_and_measure(
                join.merges(join.remaining_meetings(components))
            )
            components = (
                connected_components(components.union(merge_edges))
                if n_edges
                else components
            )
    clustered = join.sizes.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all matching pairs (`left_id` <= `right_id`) with their `n_common` and `n_union` shingle counts.

    Null ids never match. Among documents with identical sets, only the lowest id appears in `links`;
    `copies` maps every other `doc_id` to that `representative`. A cluster of near-duplicates produces
    quadratically many pairs, so prefer `cluster_near_duplicates` unless you need them.
    """
    with freeing_shuffles(docs.sparkSession):
        join = _SimilarityJoin(docs, similarity, id_col, text_col)
    links = join.links(join.first_meetings())
    if join.has_cut_groups:
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component"
        )
        links = links.union(join.links(join.remaining_meetings(empty_components)))
    return SimilarPairs(links, join.copies())


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise blank texts and null ids are kept, as they never match.
    """
    components = cluster_near_duplicates(docs, similarity, id_col, text_col)
    doc_id = column(id_col).cast("bigint")
    retained_docs = KeySet(
        components.where("component_id < doc_id").select("doc_id").distinct()
    ).drop(docs, doc_id)
    duplicate_ids, id_hash = _find_duplicate_ids(docs, doc_id)
    if not duplicate_ids.size:
        return retained_docs
    dedup_keys = doc_id.alias("doc_id"), xxhash64(text_of(text_col)).alias("text_hash")
    candidates = duplicate_ids.keep(retained_docs, id_hash).select(
        struct(*map(column, docs.columns)).alias("original"), *dedup_keys
    )
    dedup_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        xxhash64(col("original").cast("string"))
    )
    deduplicated = (
        candidates.withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
        .select("original.*")
    )
    return duplicate_ids.drop(retained_docs, id_hash).union(deduplicated)


class _SimilarityJoin:
    """Join state: per-row set `sizes`, the `distinct` sets that can match, and their group assignments (`seats`)."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ):
        self.threshold = similarity.fraction
        self.tile_weight = similarity.tile_shingles
        projected = docs.select(
            column(id_col).cast("bigint").alias("doc_id"),
            text_of(text_col).alias("text"),
        )
        sets, self.sizes = _build_sets_and_sizes(projected, similarity)
        self.linkable = sets.where("fingerprint IS NOT NULL")
        self.distinct = materialize(
            first_per_key(self.linkable, ["fingerprint"], ["doc_id"])
        )
        self.seats, self.has_cut_groups = materialize_and_measure(
            self._seats(), "bool_or(tiles > 1)"
        )

    def copies(self) -> DataFrame:
        """Map documents with identical sets to their representative.

        Materialized separately because Spark doesn't split a skewed join in a stage that also compares tile pairs.
        """
        representatives = self.distinct.selectExpr(
            "fingerprint", "doc_id AS representative"
        )
        members = attach(
            self.linkable.select("doc_id", "fingerprint"),
            representatives,
            ["fingerprint"],
            "inner",
        )
        return materialize(
            members.where("doc_id != representative").select("doc_id", "representative")
        )

    def first_meetings(self) -> DataFrame:
        partner_tiles = "filter(array_distinct(array(tile, tile DIV 2, 2 * tile, 2 * tile + 1)), other -> other < tiles)"
        assignments = self.seats.selectExpr(
            "*", "doc_id AS component", "bigint(-1) AS first_tile"
        )
        return _assign_tile_pairs(assignments, partner_tiles)

    def remaining_meetings(self, components: DataFrame) -> DataFrame:
        """Re-tile each split group for the second pass.

        Sets outside the largest component go in the first tiles, which are then paired with every tile.
        """
        labelled = self.seats.where("tiles > 1").join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        assignments = labelled.withColumn(
            "component", coalesce("component", "doc_id")
        ).withColumnRenamed("tile", "first_tile")
        layouts = summarize(
            summarize(assignments, ["hub", "component"], "sum(weight) AS weight"),
            ["hub"],
            "max(struct(weight, component)).component AS largest",
            f"ceil(max(weight) / {self.tile_weight}) AS inner_tiles",
            f"ceil((sum(weight) - max(weight)) / {self.tile_weight}) AS outer_tiles",
        )
        hash_expr = "xxhash64(doc_id, hub)"
        tile_expr = f"IF(component = largest, outer_tiles + pmod({hash_expr}, inner_tiles), pmod({hash_expr}, outer_tiles)) AS tile"
        retiled = attach(
            assignments, layouts.where("outer_tiles > 0"), ["hub"], "inner"
        ).selectExpr("*", tile_expr)
        return _assign_tile_pairs(
            retiled,
            "sequence(0L, outer_tiles + IF(component = largest, 0, inner_tiles) - 1)",
        )

    def merges(self, tile_pairs: DataFrame) -> DataFrame:
        return self._hold(tile_pairs, _merge_components, ("node", "component"))

    def links(self, tile_pairs: DataFrame) -> DataFrame:
        return self._hold(tile_pairs, _list_links, _LINK_COLUMNS)

    def _seats(self) -> DataFrame:
        """Return one row per set and hub, with the set's prefix tokens owned by that hub and its assigned tile."""
        weight_expr = (
            f"least(n_shingles + {_SET_OVERHEAD}, {self.tile_weight}) AS weight"
        )
        postings = self.distinct.selectExpr(
            "doc_id", weight_expr, "n_indexed", "posexplode(prefix) AS (place, token)"
        )
        is_useful = "count(*) > 1 AND bool_or(place < n_indexed) AS is_useful"
        hubs = (
            summarize(postings, ["token"], "min(doc_id) AS hub", is_useful)
            .where("is_useful")
            .drop("is_useful")
        )
        hub_postings = attach(
            postings.select("token", "doc_id", "weight"), hubs, ["token"], "inner"
        )
        agg_exprs = "max(weight) AS weight", "collect_list(token) AS owned"
        assignments = materialize(
            summarize(hub_postings, ["hub", "doc_id"], *agg_exprs)
        )
        with_tile_counts = attach(
            assignments, tile_counts(assignments, self.tile_weight), ["hub"], "inner"
        )
        return with_tile_counts.selectExpr(
            "*", "pmod(xxhash64(hub, doc_id), tiles) AS tile"
        )

    def _hold(
        self, tile_pairs: DataFrame, outcome, names: tuple[str, ...]
    ) -> DataFrame:
        with_tokens = tile_pairs.join(
            self.distinct.select("doc_id", "fingerprint", "n_shingles", "tokens"),
            "doc_id",
        )
        sorted_rows = with_tokens.repartition(*_TILE_PAIR_KEYS).sortWithinPartitions(
            *_TILE_PAIR_KEYS, "n_shingles", "fingerprint"
        )
        kernel = partial(
            _process_tile_pairs, threshold=self.threshold, outcome=outcome, names=names
        )
        return sorted_rows.drop("fingerprint").mapInArrow(
            kernel, ", ".join(f"{name} BIGINT" for name in names)
        )


def _find_duplicate_ids(docs: DataFrame, doc_id: Column) -> tuple[KeySet, Column]:
    """Return the ids that occur in multiple rows and their lookup key, which is hashed to make it null-safe."""
    id_hash = xxhash64(doc_id)
    return (
        KeySet(docs.groupBy(id_hash).count().where("count > 1").drop("count")),
        id_hash,
    )


def _build_sets_and_sizes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized shingle sets of the distinct rows, and the set size of every input row.

    Hash partitioning can't separate identical rows, so they are deduplicated first to avoid oversized blocks.
    """

    def build_ranked_sets(df: DataFrame) -> DataFrame:
        return materialize(
            ranked_sets(
                df,
                similarity.shingle_words,
                similarity.fraction,
                similarity.block_bytes,
            )
        )

    duplicate_ids, id_hash = _find_duplicate_ids(docs, col("doc_id"))
    if not duplicate_ids.size:
        sets = build_ranked_sets(docs)
        return sets, sets.select("doc_id", "n_shingles")
    duplicate_id_rows = duplicate_ids.keep(docs, id_hash)
    sets = build_ranked_sets(
        duplicate_ids.drop(docs, id_hash).union(
            materialize(duplicate_id_rows.distinct())
        )
    )
    sizes = duplicate_ids.drop(sets.select("doc_id", "n_shingles"), id_hash)
    return sets, sizes.union(set_sizes(duplicate_id_rows, similarity.shingle_words))


def tile_counts(assignments: DataFrame, tile_weight: int) -> DataFrame:
    """Return the number of `tiles` per `hub`, spreading groups that exceed `tile_weight` across shuffle partitions."""
    n_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_tiles = f"ceil(sum(weight) / {tile_weight})"
    parallelism = f"least(count(*) DIV {_MIN_SETS_PER_TILE}, {n_partitions})"
    return summarize(
        assignments,
        ["hub"],
        f"IF({min_tiles} > 1, greatest({min_tiles}, {parallelism}), 1) AS tiles",
    )


def _assign_tile_pairs(assignments: DataFrame, partner_tiles: str) -> DataFrame:
    paired = assignments.selectExpr("*", f"explode({partner_tiles}) AS partner")
    tile_exprs = (
        "least(tile, partner) AS low_tile",
        "greatest(tile, partner) AS high_tile",
    )
    return paired.selectExpr(
        "hub", *tile_exprs, "tile", "first_tile", "doc_id", "component", "owned"
    )


class _TilePair:
    """Sets to compare, either within a single tile or strictly across two tiles."""

    def __init__(self, records: list[dict], threshold: Fraction):
        get_fields = itemgetter(
            "doc_id", "component", "tile", "first_tile", "n_shingles"
        )
        self.ids, self.components, self.tiles, self.first_tiles, self.sizes = np.array(
            list(map(get_fields, records))
        ).T
        self.is_across = records[0]["low_tile"] != records[0]["high_tile"]
        owned_tokens = np.concatenate([record["owned"] for record in records]).view(
            np.uint64
        )
        self.sets = Tile(
            [np.frombuffer(record["tokens"], "<u8") for record in records],
            self.sizes,
            owned_tokens,
            threshold,
        )

    def candidates(self) -> Iterator[tuple[int, Candidates]]:
        for row in range(1, len(self.ids)):
            candidates = self.sets.candidates(row)
            own_tile = self.first_tiles[row]
            other_tiles = self.first_tiles[candidates.others]
            already_compared = (own_tile >= 0) & (
                (other_tiles == own_tile)
                | (other_tiles == own_tile // 2)
                | (other_tiles // 2 == own_tile)
            )
            yield row, candidates.where(
                ~already_compared
                & ((self.tiles[candidates.others] != self.tiles[row]) == self.is_across)
            )


def _merge_components(meeting: _TilePair) -> Iterator[np.ndarray]:
    """Yield edges from each merged component to its new, lower label.

    Candidates are verified in small, growing batches because one match can make many other checks redundant.
    """
    labels = meeting.components.copy()
    for row, pending in meeting.candidates():
        batch_size = 2
        while len(
            (pending := pending.where(labels[pending.others] != labels[row])).others
        ):
            matches, _ = meeting.sets.verify(row, pending.where(slice(batch_size)))
            if len(matches):
                merged_labels = labels[np.append(matches, row)]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
            pending = pending.where(slice(batch_size, None))
            batch_size = 8 * batch_size
    yield np.stack([meeting.components, labels])[:, labels != meeting.components]


def _list_links(meeting: _TilePair) -> Iterator[np.ndarray]:
    for row, candidates in meeting.candidates():
        matches, overlaps = meeting.sets.verify(row, candidates)
        pair_ids = np.minimum(meeting.ids[matches], meeting.ids[row]), np.maximum(
            meeting.ids[matches], meeting.ids[row]
        )
        yield np.stack(
            [
                *pair_ids,
                overlaps,
                meeting.sizes[matches] + meeting.sizes[row] - overlaps,
            ]
        )


def _process_tile_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, outcome, names
) -> Iterator[pa.RecordBatch]:
    results, buffer_size = [], 0
    for _, group in groupby(iter_rows(batches), itemgetter(*_TILE_PAIR_KEYS)):
        for result in outcome(_TilePair(list(group), threshold)):
            results.append(result)
            buffer_size += result.shape[1] + 1
            if buffer_size >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(results)), names=names)
                results, buffer_size = [], 0
    if results:
        yield pa.record_batch(list(np.hstack(results)), names=names)
