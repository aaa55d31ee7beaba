"""Exact substring deduplication across a corpus, using a suffix array sharded by content.

Every window of ``shortest`` bytes has an anchor (minimizer): its short substring with the lowest hash. Identical
windows have the same anchor, so suffixes can be partitioned by anchor without splitting a repeat across shards.

1. Count anchors across the corpus. Text around an anchor that occurs only once is never shuffled.
2. Merge consecutive windows with the same anchor into an excerpt. Excerpts are deduplicated, so even a passage
   that makes up a third of the corpus enters the suffix array only once.
3. Find the maximal repeats among each shard's excerpts (:mod:`tillhouse.llm.suffix_array`).
4. Join the matches back to every address of their excerpts to get all occurrences of each repeat.

Repeats are maximal within excerpts, which are shorter than twice ``shortest``. A longer passage is reported as a
chain of overlapping repeats that cover exactly the same bytes.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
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
from tillhouse.llm.suffix_array import maximal_repeats, hash_windows
from tillhouse.llm.texts import TextBatch, is_continuation_byte
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, get_shuffle_partitions

_EXCERPT_SCHEMA = "anchor long, excerpt long, content binary, places array<long>"
# A repeat matched in one excerpt: its offset there, its length, and its corpus-wide first address and count.
_MATCH_SCHEMA = (
    "anchor long, excerpt long, shift int, length int, first long, n_occurrences long"
)
_REMOVAL_SCHEMA = (
    "removed array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
)


@dataclass(frozen=True)
class RepeatFinder:
    """Finds byte strings of at least ``shortest`` bytes that occur more than once, within or across documents.

    Texts are read as UTF-8 bytes, nulls are treated as empty, and matches never cross document boundaries.
    Occurrences are ordered by document id (nulls last), then start offset. Rows with the same id are ordered by text
    hash, and ties between duplicate rows are broken arbitrarily. Excerpts are identified by 128-bit hashes.
    ``shard_excerpts`` bounds the memory used by one suffix array and does not affect which bytes are found.
    """

    shortest: int = 100
    shard_excerpts: int = 25_000

    def occurrences(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per repeat occurrence, with ``doc_id``, byte ``start`` and ``length``, and ``is_first``.

        The ``n_occurrences`` rows of one repeat share a ``repeat_id``. Other columns of ``docs`` are ignored.
        """
        with scratch_space(docs.sparkSession) as scratch:
            corpus = _build_sorted_corpus(docs.select(doc_id, text), doc_id, text)
            occurrences_df = materialize(self._find(corpus, scratch))

        def resolve_addresses(block: Block, matches: pa.Table) -> list:
            positions = matches["address"].to_numpy() - block.address
            row_idx = np.searchsorted(block.texts.offsets, positions, side="right") - 1
            return [
                block.rows[doc_id].take(row_idx),
                positions - block.texts.offsets[row_idx],
                *matches.columns[:-1],
            ]

        location_fields = [
            StructField("id", docs.schema[doc_id].dataType),
            *StructType.fromDDL("start long"),
        ]
        return corpus.map_with(
            route_to_blocks(occurrences_df, "address"),
            resolve_addresses,
            StructType([*location_fields, *occurrences_df.schema]),
        ).select(
            F.concat_ws("-", F.hex("first"), "length").alias("repeat_id"),
            "n_occurrences",
            F.col("id").alias(doc_id),
            "start",
            "length",
            (F.col("address") == F.col("first")).alias("is_first"),
        )

    def remove(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove from each text the bytes covered by any occurrence of a repeat other than the first.

        Adds ``removed``, the merged byte ranges that were removed, and ``kept_bytes``, the exact remaining bytes.
        ``kept_text`` also retains characters that a range only partly covers, and is null for a null text. Existing
        columns with these names are replaced, and all others are preserved.
        """
        removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
        docs = docs.drop(*removal_schema.names)
        with scratch_space(docs.sparkSession) as scratch:
            corpus = _build_sorted_corpus(docs, doc_id, text)
            duplicates_df = self._find(corpus, scratch).where(
                F.col("address") != F.col("first")
            )
            # Ranges take far less space when collected into per-block arrays, and the number per block is bounded.
            agg_exprs = [
                F.collect_list(name).alias(name) for name in ("address", "length")
            ]
            spans_df = materialize(
                route_to_blocks(duplicates_df, "address")
                .groupBy("block")
                .agg(*agg_exprs)
            )
        return corpus.map_with(
            spans_df,
            partial(_remove_spans, text),
            StructType([*docs.schema, *removal_schema]),
        )

    def _find(self, corpus: Corpus, scratch: ScratchStorage) -> DataFrame:
        """Return the ``address``, ``length``, ``first`` address and ``n_occurrences`` of every repeat occurrence."""
        anchor_counts_df = scratch.store(
            corpus.totals(lambda block: KeyCounts.of(self._excerpts(block.texts)[0]))
        )
        excerpts_df = scratch.store(
            corpus.map_with(anchor_counts_df, self._shared_excerpts, _EXCERPT_SCHEMA)
        )
        agg_exprs = F.min(F.array_min("places")).alias("first"), F.sum(
            F.size("places")
        ).alias("n_occurrences")
        distinct_df = scratch.store(
            excerpts_df.groupBy("anchor", "excerpt", "content").agg(*agg_exprs)
        )
        matches_df = scratch.store(self._search(distinct_df, scratch))
        scratch.discard(anchor_counts_df, distinct_df)

        joined_df = lookup_join(
            excerpts_df.drop("content"), matches_df, ["anchor", "excerpt"], "inner"
        )
        joined_df = joined_df.withColumn("place", F.explode("places"))
        return joined_df.select(
            (F.col("place") + F.col("shift")).alias("address"),
            "length",
            "first",
            "n_occurrences",
        )

    def _excerpts(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, start and length of each run of windows that share an anchor."""
        anchor_width = max(self.shortest // 3, 1)
        anchor_starts = _sliding_argmin(
            hash_windows(texts.data, anchor_width), self.shortest - anchor_width + 1
        )
        start_limits = np.maximum(
            texts.offsets[1:] - self.shortest + 1, texts.offsets[:-1]
        )
        boundaries = np.sort(
            np.concatenate(
                [find_run_offsets(anchor_starts), texts.offsets, start_limits]
            )
        )
        starts = boundaries[:-1][np.diff(boundaries) > 0]
        ends = boundaries[1:][np.diff(boundaries) > 0]
        in_bounds = (
            ends
            <= start_limits[np.searchsorted(texts.offsets, starts, side="right") - 1]
        )
        starts, ends = starts[in_bounds], ends[in_bounds]
        hashes = hash_spans(
            texts.data,
            anchor_starts[starts].astype(np.int64),
            np.full(len(starts), anchor_width),
        )
        return hashes, starts, ends - starts + self.shortest - 1

    def _shared_excerpts(self, block: Block, anchor_counts: pa.Table) -> list:
        """Return the block's distinct excerpts whose anchor repeats in the corpus, each with its addresses."""
        anchors, starts, lengths = self._excerpts(block.texts)
        is_shared = lookup_totals(anchors, anchor_counts) > 1
        anchors = anchors[is_shared]
        starts = starts[is_shared]
        lengths = lengths[is_shared]
        hashes = hash_spans(block.texts.data, starts, lengths)
        order = np.lexsort((hashes, anchors))
        group_offsets = find_run_offsets(anchors[order], hashes[order])
        # Overlapping excerpts compress well when stored in text order.
        text_order = np.argsort(order[group_offsets[:-1]])
        first_idx = order[group_offsets[:-1]][text_order]
        content = to_binary_array(
            block.texts.data[concat_ranges(starts[first_idx], lengths[first_idx])],
            lengths_to_offsets(lengths[first_idx]),
        )
        addresses = to_list_array(block.address + starts[order], group_offsets).take(
            text_order
        )
        return [
            anchors[first_idx].view(np.int64),
            hashes[first_idx].view(np.int64),
            content,
            addresses,
        ]

    def _search(self, distinct_df: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Find repeats in the distinct excerpts and return them as ``_MATCH_SCHEMA`` rows."""
        hot_anchors_df = (
            distinct_df.groupBy("anchor")
            .count()
            .where(F.col("count") > self.shard_excerpts)
        )
        hot_anchors_df = scratch.store(hot_anchors_df.select("anchor"))
        n_shards = max(
            math.ceil(distinct_df.count() / self.shard_excerpts),
            2 * get_shuffle_partitions(distinct_df.sparkSession),
        )
        sharded_df = lookup_join(
            distinct_df, hot_anchors_df, ["anchor"], "anti"
        ).withColumn("shard", F.pmod("anchor", F.lit(n_shards)))
        search = partial(_search_shard, self.shortest, to_arrow_layout(_MATCH_SCHEMA))
        matches_df = sharded_df.groupBy("shard").applyInArrow(
            lambda shard: search(shard), _MATCH_SCHEMA
        )
        if hot_anchors_df.isEmpty():
            return matches_df
        return matches_df.unionByName(
            self._search_windows(
                lookup_join(distinct_df, hot_anchors_df, ["anchor"], "semi"), scratch
            )
        )

    def _search_windows(
        self, excerpts_df: DataFrame, scratch: ScratchStorage
    ) -> DataFrame:
        """Run an exact fallback search for hot anchors, which have more distinct excerpts than fit in a shard.

        Suffixes are grouped by their first ``shortest`` bytes, and each prefix that occurs more than once is a repeat.
        """
        max_shift = F.length("content") - self.shortest
        windows_df = excerpts_df.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), max_shift))
        )
        windows_df = windows_df.withColumn(
            "content", F.substring("content", F.col("shift") + 1, F.lit(self.shortest))
        )
        agg_exprs = F.min(F.col("first") + F.col("shift")).alias("first"), F.sum(
            "n_occurrences"
        ).alias("n_occurrences")
        repeated_df = scratch.store(
            windows_df.groupBy("content")
            .agg(*agg_exprs)
            .where(F.col("n_occurrences") > 1)
        )
        matches_df = lookup_join(
            windows_df.drop("first", "n_occurrences"), repeated_df, ["content"], "inner"
        )
        return matches_df.drop("content").withColumn("length", F.lit(self.shortest))


def _build_sorted_corpus(docs: DataFrame, doc_id: str, text: str) -> Corpus:
    """Build a corpus whose byte addresses follow document order. Duplicate rows are spread across tasks."""
    sort_keys = [F.col(doc_id).asc_nulls_last(), F.xxhash64(text)]
    partitioned_df = docs.repartitionByRange(*sort_keys, F.spark_partition_id())
    return Corpus.store(
        partitioned_df.sortWithinPartitions(*sort_keys), text, materialize
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum for each sliding window of ``width`` 32-bit values."""
    minima = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _search_shard(shortest: int, layout: pa.Schema, shard: pa.Table) -> pa.Table:
    data, offsets = from_binary_array(shard["content"])
    first_addresses = shard["first"].to_numpy()
    counts = shard["n_occurrences"].to_numpy()
    sizes = np.diff(offsets)
    group_offsets, lengths, excerpt_idx, starts = maximal_repeats(
        data, offsets, shortest
    )
    group_idx = offsets_to_parent_indices(group_offsets)
    min_addresses = np.minimum.reduceat(
        first_addresses[excerpt_idx] + starts, group_offsets[:-1]
    )[group_idx]
    internal_matches = (
        excerpt_idx,
        starts,
        lengths[group_idx],
        min_addresses,
        np.add.reduceat(counts[excerpt_idx], group_offsets[:-1])[group_idx],
    )

    # A duplicated excerpt is itself a repeat. Emit it as a leaf unless an LCP interval already covers its full length.
    is_leaf = counts > 1
    is_leaf[excerpt_idx[lengths[group_idx] == sizes[excerpt_idx]]] = False
    leaf_idx = np.flatnonzero(is_leaf)
    leaf_matches = (
        leaf_idx,
        np.zeros_like(leaf_idx),
        sizes[leaf_idx],
        first_addresses[leaf_idx],
        counts[leaf_idx],
    )
    excerpt_idx, *columns = map(
        np.concatenate, zip(internal_matches, leaf_matches, strict=True)
    )
    return to_arrow_table(
        [
            shard["anchor"].take(excerpt_idx),
            shard["excerpt"].take(excerpt_idx),
            *columns,
        ],
        layout,
    )


def _remove_spans(text: str, block: Block, cuts: pa.Table) -> list:
    data = block.texts.data
    offsets = block.texts.offsets
    starts = pc.list_flatten(cuts["address"]).to_numpy() - block.address
    ends = starts + pc.list_flatten(cuts["length"]).to_numpy()
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    group_offsets = find_run_offsets(row_idx, np.cumsum(starts > np.roll(max_ends, 1)))
    starts, ends, row_idx = (
        starts[group_offsets[:-1]],
        max_ends[group_offsets[1:] - 1],
        row_idx[group_offsets[:-1]],
    )
    removed = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )

    def delete_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = np.maximum(ends - starts, 0)
        cumulative_removed = lengths_to_offsets(
            np.bincount(row_idx, lengths, len(block.texts)).astype(np.int64)
        )
        return to_binary_array(
            np.delete(data, concat_ranges(starts, lengths)),
            offsets - cumulative_removed,
        )

    char_boundaries = np.flatnonzero(np.append(~is_continuation_byte(data), True))
    aligned_spans = (
        char_boundaries[np.searchsorted(char_boundaries, starts)],
        char_boundaries[np.searchsorted(char_boundaries, ends, side="right") - 1],
    )
    kept_text = pc.if_else(
        block.rows[text].is_valid(),
        delete_ranges(*aligned_spans).view(pa.string()),
        None,
    )
    row_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    return [
        *block.rows.columns,
        to_list_array(removed, row_offsets),
        delete_ranges(starts, ends),
        kept_text,
    ]
