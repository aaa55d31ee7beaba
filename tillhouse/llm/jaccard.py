"""Exact Jaccard similarity self-join of documents on their word shingles, using parity sketches.

1. Each shingle set is sketched per size band, and sketch segments are counted across the corpus. Each set keeps
   only as many of its rarest segments as the pigeonhole principle requires. Most sets share none and are pruned.
2. Identical sets are deduplicated, then joined on their segments. Sets whose segments have the same leader (lowest
   node id) form a neighbourhood, so a set is shuffled to a few neighbourhoods rather than once per segment.
3. Each neighbourhood is partitioned into strips of bounded size. Within a strip, Hamming distances between bit
   sketches filter out most pairs. The rest are verified on the full sets, unless they are already connected.
4. Pairs of strips (tiles) in a neighbourhood are compared only where they still contain different components. A
   large cluster of near-duplicates therefore takes linear time, plus the cost of comparing its outliers with it.

There are no false negatives, except from 64-bit shingle hash collisions. Components do not require listing all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from tillhouse.llm.blocks import (
    Block,
    Corpus,
    ScratchStorage,
    KeyCounts,
    to_arrow_layout,
    scratch_space,
    to_arrow_table,
    route_to_blocks,
    lookup_totals,
)
from tillhouse.llm.sketches import SketchedSets, JaccardThreshold, build_shingle_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.session import materialize, get_shuffle_partitions

_SKETCH_SCHEMA = "address long, n_shingles long, digest_a long, digest_b long, segments array<long>, shingles binary"
_SET_KEY_COLUMNS = ["n_shingles", "digest_a", "digest_b"]
_EDGE_SCHEMA = "a long, b long"
# Approximate fixed overhead of comparing a set, in shingles. This bounds the number of sets per strip.
_COST_PER_SET = 200


class _Candidates(NamedTuple):
    """Candidate generation output: all rows, a ``node`` per candidate set, neighbourhood members and shingle sets."""

    rows: DataFrame
    classes: DataFrame
    members: DataFrame
    sets: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles (ASCII-lowercased) are at least ``percent``% similar.

    A text with fewer words is a single shingle. A null or wordless text has an empty set and matches nothing. Rows
    are identified by position, so duplicate rows match each other and ids may be null or duplicated.
    ``strip_shingles`` bounds the memory used per comparison and does not affect the result.
    """

    percent: int = 75
    width: int = 5
    strip_shingles: int = 200_000

    def components(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per document with its connected component. Other input columns are ignored.

        The output has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
        ``component_size`` (its document count) and ``n_copies`` (the number of documents with an identical set).
        """
        with scratch_space(docs.sparkSession) as scratch:
            members = self._members(
                Corpus.store(docs.select(doc_id, text), text, scratch.store),
                doc_id,
                scratch,
            )
        agg_exprs = F.min("id").alias("component_id"), F.count("*").alias(
            "component_size"
        )
        with_stats = lookup_join(
            members,
            materialize(members.groupBy("component").agg(*agg_exprs)),
            ["component"],
        )
        return with_stats.select(
            F.col("id").alias(doc_id),
            "n_shingles",
            "component_id",
            "component_size",
            "n_copies",
        )

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep one row per component, choosing the smallest id (nulls last) and preserving all columns."""
        with scratch_space(docs.sparkSession) as scratch:
            corpus = Corpus.store(docs, text, materialize)
            members = self._members(corpus, doc_id, scratch)
        first_address = F.min(F.struct(F.isnull("id"), "id", "digest_a", "address"))[
            "address"
        ]
        representatives = (
            members.groupBy("component")
            .agg(first_address.alias("address"))
            .drop("component")
        )

        def select_rows(block: Block, addresses: pa.Table) -> list:
            return block.rows.take(
                np.sort(addresses["address"].to_numpy()) - block.address
            ).columns

        return corpus.map_with(
            route_to_blocks(representatives, "address"), select_rows, docs.schema
        )

    def pairs(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

        A set is identified by its smallest document id. The first DataFrame lists each pair once, as ``id_a`` and
        ``id_b``; it grows quadratically with the size of a near-duplicate cluster, which :meth:`components` avoids.
        The second maps each ``doc_id`` to its ``set_id``.
        """
        with scratch_space(docs.sparkSession) as scratch:
            candidates = self._candidates(
                Corpus.store(docs.select(doc_id, text), text, scratch.store),
                doc_id,
                scratch,
            )
            members = self._in_strips(candidates.members, ["leader"], scratch)
            tiles = _replicate_to_tiles(
                members, F.col("strip"), F.lit(0), F.col("strips") - 1
            )
            edges = scratch.store(
                self._link_tiles(tiles, candidates.sets, _find_all_edges).distinct()
            )

            rows = scratch.store(
                lookup_join(candidates.rows, candidates.classes, _SET_KEY_COLUMNS)
            )
            set_ids = scratch.store(
                rows.dropna(subset=["node"])
                .groupBy("node")
                .agg(F.min("id").alias("set_id"))
            )
            id_pairs = lookup_join_all(
                edges, {"a": set_ids.toDF("a", "id_a"), "b": set_ids.toDF("b", "id_b")}
            )
            sorted_ids = F.array_sort(F.array("id_a", "id_b"))
            ordered_pairs = id_pairs.select(
                sorted_ids[0].alias("id_a"), sorted_ids[1].alias("id_b")
            )
            membership = lookup_join(rows, set_ids, ["node"]).select(
                "id", F.coalesce("set_id", "id")
            )
            return materialize(ordered_pairs), materialize(
                membership.toDF(doc_id, "set_id")
            )

    def _members(
        self, corpus: Corpus, doc_id: str, scratch: ScratchStorage
    ) -> DataFrame:
        """Return each row's ``id``, ``address``, set digest, ``n_copies`` and an arbitrary ``component`` label."""
        candidates = self._candidates(corpus, doc_id, scratch)
        labels = self._connect(candidates.members, candidates.sets, scratch)
        labelled = lookup_join(
            candidates.rows,
            lookup_join(candidates.classes, labels, ["node"]),
            _SET_KEY_COLUMNS,
        )
        component = F.coalesce("component", "node", "address").alias("component")
        n_copies = F.coalesce("n_copies", F.lit(1)).alias("n_copies")
        return materialize(
            labelled.select("id", "address", *_SET_KEY_COLUMNS, n_copies, component)
        )

    def _candidates(
        self, corpus: Corpus, doc_id: str, scratch: ScratchStorage
    ) -> _Candidates:
        threshold = JaccardThreshold(self.percent)
        totals = scratch.store(
            corpus.totals(
                lambda block: KeyCounts.of(
                    threshold.segments(
                        *build_shingle_sets(block.texts, self.width)
                    ).keys
                )
            )
        )
        schema = StructType(
            [
                StructField("id", corpus.schema[doc_id].dataType),
                *StructType.fromDDL(_SKETCH_SCHEMA),
            ]
        )
        sketches = scratch.store(
            corpus.map_with(totals, partial(self._sketch, doc_id), schema)
        )
        scratch.discard(totals)

        matched = sketches.where(F.size("segments") > 0).withColumnRenamed(
            "address", "node"
        )
        classes = scratch.store(
            matched.groupBy(*_SET_KEY_COLUMNS).agg(
                F.min("node").alias("node"), F.count("*").alias("n_copies")
            )
        )
        distinct_sets = lookup_join(
            matched.select("node", "n_shingles", "segments"),
            classes.select("node"),
            ["node"],
            "semi",
        )
        rows = sketches.drop("segments", "shingles")
        sets = matched.select("node", "shingles")
        return _Candidates(
            rows, classes, _build_neighbourhoods(distinct_sets, scratch), sets
        )

    def _sketch(self, doc_id: str, block: Block, totals: pa.Table) -> list:
        shingles, offsets = build_shingle_sets(block.texts, self.width)
        segments = JaccardThreshold(self.percent).segments(shingles, offsets)
        keys, set_indices = segments.shared(lookup_totals(segments.keys, totals))
        sizes = np.diff(offsets)
        n_keys = np.bincount(set_indices, minlength=len(block.texts))
        return [
            block.rows[doc_id],
            block.address + np.arange(len(sizes)),
            sizes,
            segment_sums(shingles, offsets).view(np.int64),
            segment_sums(mix64(shingles), offsets).view(np.int64),
            to_list_array(keys.view(np.int64), lengths_to_offsets(n_keys)),
            to_binary_array(
                shingles[np.repeat(n_keys > 0, sizes)],
                lengths_to_offsets(sizes * (n_keys > 0)),
            ),
        ]

    def _connect(
        self, members: DataFrame, sets: DataFrame, scratch: ScratchStorage
    ) -> DataFrame:
        """Return the ``component`` of each ``node`` that matches another in one of its neighbourhoods."""
        members = self._in_strips(members, ["leader"], scratch)
        # Replicate the leader to every strip of its neighbourhood, so sets similar to it connect across strips.
        leaders = members.select("leader", "strip", F.col("leader").alias("node"))
        tiles = members.select("leader", "strip", "node").union(leaders).distinct()
        tiles = tiles.withColumns(
            {"other": F.col("strip"), "component": F.col("node"), "probes": F.lit(True)}
        )
        edges = scratch.store(self._link_tiles(tiles, sets, _find_spanning_edges))
        labels = connected_components(edges)

        multi_strip = members.where(F.col("strips") > 1).select(
            "leader", "node", "n_shingles"
        )
        if multi_strip.isEmpty():
            return labels
        multi_strip = lookup_join(multi_strip, labels, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        )
        tiles = self._across_strips(scratch.store(multi_strip), scratch)
        cross_strip_edges = scratch.store(
            self._link_tiles(tiles, sets, _find_spanning_edges)
        )
        if cross_strip_edges.isEmpty():
            return labels
        return connected_components(labels.toDF("a", "b").union(cross_strip_edges))

    def _in_strips(
        self, members: DataFrame, group_cols: list[str], scratch: ScratchStorage
    ) -> DataFrame:
        """Hash-partition each group by size, adding the partition count ``strips`` and each member's ``strip``."""
        n_strips = F.ceil(
            F.sum(F.col("n_shingles") + _COST_PER_SET) / self.strip_shingles
        )
        large_groups = scratch.store(
            members.groupBy(*group_cols)
            .agg(n_strips.alias("strips"))
            .where(F.col("strips") > 1)
        )
        with_strip_counts = lookup_join(members, large_groups, group_cols).fillna(
            1, ["strips"]
        )
        return with_strip_counts.withColumn(
            "strip", F.pmod(F.xxhash64("leader", "node"), "strips")
        )

    def _across_strips(self, members: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Build tiles that compare each set outside its neighbourhood's largest component with all other members."""
        sizes = members.groupBy("leader", "component").count()
        largest = sizes.groupBy("leader").agg(
            F.max(F.struct("count", "component"))["component"].alias("main")
        )
        members = lookup_join(members, scratch.store(largest), ["leader"])
        members = members.withColumn("outlier", F.col("component") != F.col("main"))
        members = scratch.store(
            self._in_strips(members, ["leader", "outlier"], scratch)
        )

        def count_strips(condition: Column) -> Column:
            return F.max(F.when(condition, F.col("strips")))

        is_outlier = F.col("outlier")
        grids = members.groupBy("leader").agg(
            count_strips(is_outlier).alias("height"),
            count_strips(~is_outlier).alias("width"),
        )
        with_grid = lookup_join(
            members, scratch.store(grids.dropna()), ["leader"], "inner"
        )
        # The largest component's strips count down from -1. Each outlier strip pairs with itself and all lower strips.
        strip = F.when(is_outlier, F.col("strip")).otherwise(-1 - F.col("strip"))
        return _replicate_to_tiles(
            with_grid,
            strip,
            F.when(is_outlier, -F.col("width")).otherwise(0),
            F.col("height") - 1,
            "component",
        )

    def _link_tiles(
        self, tiles: DataFrame, sets: DataFrame, find_edges: Callable
    ) -> DataFrame:
        """Apply ``find_edges`` to each tile and its sketched sets, returning edges as columns ``a`` and ``b``."""
        tile = ["leader", "strip", "other"]
        with_shingles = tiles.join(sets.hint("merge"), "node")
        # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
        repartitioned = with_shingles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *tile
        )
        threshold = JaccardThreshold(self.percent)
        layout = to_arrow_layout(_EDGE_SCHEMA)

        def process_tile(rows: pa.Table) -> pa.Table:
            sketched_sets = SketchedSets(
                *from_binary_array(rows["shingles"], np.uint64), threshold
            )
            return to_arrow_table(find_edges(rows, sketched_sets), layout)

        return repartitioned.groupBy(*tile).applyInArrow(process_tile, _EDGE_SCHEMA)


def _build_neighbourhoods(
    distinct_sets: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Map each ``node`` to the ``leader`` (lowest node id) of every segment it shares with another node."""
    postings = scratch.store(
        distinct_sets.select(
            "node", "n_shingles", F.explode("segments").alias("segment")
        )
    )
    leaders = postings.groupBy("segment").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    leaders = scratch.store(leaders.where(F.col("size") > 1).drop("size"))
    return scratch.store(
        lookup_join(postings, leaders, ["segment"], "inner").drop("segment").distinct()
    )


def _replicate_to_tiles(
    members: DataFrame,
    strip: Column,
    min_strip: Column,
    max_strip: Column,
    *extra_cols: str,
) -> DataFrame:
    """Replicate members to the tiles pairing their ``strip`` with each strip in range. The higher strip ``probes``."""
    exploded = members.withColumn("met", F.explode(F.sequence(min_strip, max_strip)))
    tile = F.greatest(strip, "met").alias("strip"), F.least(strip, "met").alias("other")
    return exploded.select(
        "leader", *tile, "node", (strip >= F.col("met")).alias("probes"), *extra_cols
    )


def _iter_comparisons(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe row in a tile, with the indices of the rows to compare it against."""
    is_probe = tile["probes"].to_numpy()
    is_diagonal = tile["strip"][0] == tile["other"][0]
    targets = np.flatnonzero(~is_probe)
    return (
        (probe, np.arange(probe) if is_diagonal else targets)
        for probe in np.flatnonzero(is_probe)
    )


def _find_all_edges(tile: pa.Table, sets: SketchedSets) -> list[np.ndarray]:
    candidates = (
        (probe, target)
        for probe, targets in _iter_comparisons(tile)
        for target in sets.candidates(probe, targets)
    )
    matched_pairs = np.array(
        [pair for pair in candidates if sets.similar(*pair)], np.int64
    ).reshape(-1, 2)
    nodes = tile["node"].to_numpy()[matched_pairs]
    return [nodes.min(1), nodes.max(1)]


def _find_spanning_edges(tile: pa.Table, sets: SketchedSets) -> list[np.ndarray]:
    """Return spanning edges between the tile's components, with the same connectivity as the full edge set."""
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for probe, targets in _iter_comparisons(tile):
        targets = sets.candidates(
            probe, targets[components[targets] != components[probe]]
        )
        while len(targets):
            target, targets = targets[0], targets[1:]
            if sets.similar(probe, target):
                min_label, max_label = sorted(components[[probe, target]])
                components[components == max_label] = min_label
                targets = targets[components[targets] != min_label]
    is_merged = components != initial_components
    return [components[is_merged], initial_components[is_merged]]
