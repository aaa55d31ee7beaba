"""Exact co-occurrence counts for market basket analysis: frequent pairs and frequent itemsets of any size.

Baskets are never truncated or sampled. Only candidates that provably cannot be frequent are pruned.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, lookup_join_all, prefilter, union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import HotKeys, find_hot_keys, row_salt
from tillhouse.session import (
    run_concurrently,
    materialize,
    materialize_pass,
    get_shuffle_partitions,
)

_PAIR_COLUMNS = ["item_a", "item_b"]
# Each basket skipped for an item costs one lookup per candidate pair of that item. Skipping is only worthwhile for
# a few baskets per item, and only for oversized baskets (more than _OVERSIZED_BASKET_BLOCKS blocks).
_MAX_SKIPPED_BASKETS = 8
_OVERSIZED_BASKET_BLOCKS = 4
# A task uses about 200 bytes per distinct pair it counts, so this many pairs take about 50 MB.
_PAIRS_PER_TASK = 250_000
# Cap the tasks per shuffle partition to avoid producing too many small shuffle blocks.
_MAX_TASKS_PER_PARTITION = 64


class Baskets(NamedTuple):
    """Baskets prepared for frequent itemset mining with a minimum support count of ``min_baskets``.

    ``ordinary`` has one sorted array of at most ``block_size`` ``items`` per basket. Larger baskets, if any, are
    stored in ``large`` as one row per ``basket`` and ``item``, along with the basket's ``size``.
    """

    ordinary: DataFrame
    large: DataFrame | None
    min_baskets: int
    block_size: int


def build_baskets(df: DataFrame, min_baskets: int, block_size: int = 512) -> Baskets:
    """Deduplicate (``basket``, ``item``) rows and group them into baskets. Infrequent items may be pruned."""
    if min_baskets < 1:
        raise ValueError("A frequent set is in at least one basket.")
    candidate_items = (
        df.groupBy("item").count().where(F.col("count") >= min_baskets).select("item")
    )
    large_candidates = (
        df.groupBy("basket").count().where(F.col("count") > block_size).select("basket")
    )
    candidate_items, large_candidates = run_concurrently(
        df.sparkSession, materialize, [candidate_items, large_candidates]
    )
    df, large = prefilter(df, candidate_items), None
    if not large_candidates.isEmpty():
        # Duplicate rows can inflate a basket's size, so recount the candidates after deduplication.
        basket_items = materialize(
            lookup_join(df, large_candidates, ["basket"], "semi").distinct()
        )
        sizes = materialize(
            basket_items.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > block_size)
        )
        if not sizes.isEmpty():
            large = materialize(lookup_join(basket_items, sizes, ["basket"], "inner"))
            df = lookup_join(df, sizes, ["basket"], "anti")
    return Baskets(
        materialize(_group_into_arrays(df).drop("basket")),
        large,
        min_baskets,
        block_size,
    )


def count_baskets_per_item(baskets: Baskets) -> DataFrame:
    """Return each ``item`` with the number of ``baskets`` that contain it."""
    items = baskets.ordinary.select(F.explode("items").alias("item"))
    if baskets.large is not None:
        items = items.unionByName(baskets.large.select("item"))
    return items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return each frequent pair ``item_a`` < ``item_b`` with the number of ``baskets`` that contain both.

    Pairs from ordinary baskets are generated locally at a bounded cost per item. Large baskets are split into blocks
    and paired across tasks. Oversized baskets use prefix filtering, as in set-similarity joins: each item skips up
    to ``min_baskets - 1`` of them. A frequent pair is still generated from the smallest basket that contains it, and
    its count is completed by looking up the skipped baskets. A few oversized baskets thus need no pair generation.
    """
    pair_lists = _pair_within_arrays(baskets.ordinary)
    large = baskets.large
    is_frequent = F.col("baskets") >= baskets.min_baskets
    sizes = baskets.ordinary.select(F.size("items").alias("size"))
    # Each item is in only a small fraction of a large basket's pairs, so only ordinary baskets can cause hot keys.
    hot_keys = find_hot_keys(pair_lists, ["item_a"])
    if large is None:
        return _count_pairs_by_item(
            pair_lists, _estimate_task_count(sizes), hot_keys
        ).where(is_frequent)

    oversized = large.where(
        F.col("size") > _OVERSIZED_BASKET_BLOCKS * baskets.block_size
    )
    skipped = top_n_per_group(
        oversized,
        ["item"],
        [F.desc("size"), "basket"],
        min(baskets.min_baskets - 1, _MAX_SKIPPED_BASKETS),
    )
    skipped = materialize(skipped.select("basket", "item"))
    remaining = large.join(skipped, ["basket", "item"], "anti")
    sizes = sizes.union(remaining.groupBy("basket").count().select("count"))
    pair_lists = pair_lists.unionByName(_pair_in_blocks(remaining, baskets.block_size))
    counts = _count_pairs_by_item(pair_lists, _estimate_task_count(sizes), hot_keys)
    return (
        counts
        if skipped.isEmpty()
        else _add_skipped_basket_counts(counts, skipped, baskets)
    ).where(is_frequent)


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return each frequent itemset of two or more sorted ``items`` with the number of ``baskets`` that contain it.

    Itemsets grow by one item per pass. For each frequent prefix, a basket is projected onto the later items known
    to extend that prefix. Identical projections are then merged, so each pass reads less than the previous one.
    Array length is bounded by the number of items that appear in frequent pairs.
    """
    levels = [
        materialize(
            find_frequent_pairs(baskets).select(
                F.array(_PAIR_COLUMNS).alias("items"), "baskets"
            )
        )
    ]
    suffixes = baskets.ordinary
    if baskets.large is not None:
        paired_items = levels[0].select(F.explode("items").alias("item")).distinct()
        suffixes = union_all(
            [
                suffixes,
                _group_into_arrays(
                    lookup_join(baskets.large, paired_items, ["item"], "semi")
                ),
            ]
        )
    suffixes = suffixes.select(
        F.slice("items", 1, 0).alias("prefix"), "items", F.lit(1).alias("baskets")
    )

    support = F.sum("baskets").alias("baskets")
    while True:
        prefix_extensions = materialize(
            levels[-1]
            .groupBy(F.slice("items", 1, len(levels)).alias("prefix"))
            .agg(F.collect_list(F.element_at("items", -1)).alias("extensions"))
            .where(F.size("extensions") > 1)
        )
        if prefix_extensions.isEmpty():
            return union_all(levels)
        projected = (
            lookup_join(
                _extend_prefixes(suffixes), prefix_extensions, ["prefix"], "inner"
            )
            .withColumn("items", F.sort_array(F.array_intersect("items", "extensions")))
            .where(F.size("items") > 1)
        )
        suffixes = materialize_pass(
            projected.groupBy("prefix", "items").agg(support), len(levels)
        )
        candidates = _extend_prefixes(suffixes).withColumn("item", F.explode("items"))
        counts = candidates.groupBy(
            F.array_append("prefix", F.col("item")).alias("items")
        ).agg(support)
        levels.append(
            materialize(counts.where(F.col("baskets") >= baskets.min_baskets))
        )


def _group_into_arrays(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("basket", *extra_keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _items_after(position_col: str) -> Column:
    return F.slice("items", F.col(position_col) + 2, F.size("items"))


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Emit one row per item, appending that item to the prefix and keeping only the items after it."""
    return suffixes.select("*", F.posexplode("items").alias("at", "item")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        _items_after("at").alias("items"),
        "baskets",
    )


def _pair_within_arrays(df: DataFrame) -> DataFrame:
    """Emit each item except the last in its array as ``item_a``, with the items after it as ``partners``."""
    exploded = df.select("items", F.posexplode("items").alias("at", "item_a"))
    return exploded.where(F.col("at") + 1 < F.size("items")).select(
        "item_a", _items_after("at").alias("partners")
    )


def _pair_in_blocks(large: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket's items into blocks, then generate pairs within and across blocks in parallel."""
    with_block_count = large.withColumn("blocks", F.ceil(F.col("size") / block_size))
    blocks = _group_into_arrays(
        with_block_count.withColumn("block", F.pmod(F.xxhash64("item"), "blocks")),
        "blocks",
        "block",
    )
    partners = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    tiles = (
        blocks.withColumn("partner", F.explode(partners))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
        .repartition(get_shuffle_partitions(large.sparkSession), "basket", "tile")
        .groupBy("basket", "tile")
        .agg(F.collect_list("items").alias("sides"))
    )
    sides = tiles.select("sides", F.posexplode("sides").alias("side", "items"))
    # If no item hashed to one of a tile's two blocks, the tile has only one side and produces no pairs.
    exploded = sides.withColumn(
        "opposite", F.get("sides", 1 - F.col("side"))
    ).withColumn("item_a", F.explode("items"))
    partners = F.filter("opposite", lambda item: item > F.col("item_a")).alias(
        "partners"
    )
    cross_block_pairs = exploded.where(
        F.col("item_a") < F.try_element_at("opposite", F.lit(-1))
    ).select("item_a", partners)
    return _pair_within_arrays(blocks).union(cross_block_pairs)


def _estimate_task_count(sizes: DataFrame) -> int:
    """Estimate the task count from basket sizes. Input bytes are a poor proxy because pairs grow quadratically."""
    spark = sizes.sparkSession
    size = F.col("size").cast("double")
    [(num_pairs,)] = sizes.agg(F.sum(size * (size - 1) / 2)).collect()
    num_tasks = max(
        math.ceil((num_pairs or 0) / _PAIRS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks, _MAX_TASKS_PER_PARTITION * get_shuffle_partitions(spark))


def _count_pairs_by_item(
    pair_lists: DataFrame, num_tasks: int, hot_keys: HotKeys
) -> DataFrame:
    """Count pairs by repartitioning on ``item_a`` and exploding ``partners`` only after the shuffle.

    Aggregating before the shuffle would make each task hold every distinct pair in its baskets, which can be
    hundreds per item. Items in ``hot_keys`` are salted across several tasks and their partial counts are summed.
    """

    def count_pairs(df: DataFrame, *salt: Column) -> DataFrame:
        # The arrays are never empty. explode_outer avoids explode's emptiness check, which would rebuild each array.
        repartitioned = df.repartition(num_tasks, "item_a", *salt)
        return _count(
            repartitioned.select("item_a", F.explode_outer("partners").alias("item_b"))
        )

    if not hot_keys:
        return count_pairs(pair_lists)
    return count_pairs(pair_lists.where(~hot_keys.is_hot())).union(
        count_pairs(
            pair_lists.where(hot_keys.is_hot()),
            F.pmod(row_salt(pair_lists), hot_keys.pieces()),
        )
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _add_skipped_basket_counts(
    counts: DataFrame, skipped: DataFrame, baskets: Baskets
) -> DataFrame:
    """Add co-occurrences from skipped baskets to the pairs that can still reach the minimum support."""
    skipped_per_item = materialize(
        skipped.groupBy("item").agg(F.collect_list("basket"))
    )
    joined = lookup_join_all(
        counts,
        {
            item_col: skipped_per_item.toDF(item_col, f"skipped_by_{item_col}")
            for item_col in _PAIR_COLUMNS
        },
    )
    skipped_by_a = F.col("skipped_by_item_a")
    skipped_by_b = F.col("skipped_by_item_b")
    uncounted_baskets = F.coalesce(
        F.array_union(skipped_by_a, skipped_by_b), skipped_by_a, skipped_by_b, F.array()
    )
    candidates = joined.select(
        *_PAIR_COLUMNS, "baskets", uncounted_baskets.alias("unseen")
    )
    candidates = materialize(
        candidates.where(F.col("baskets") + F.size("unseen") >= baskets.min_baskets)
    )

    matches = candidates.select(*_PAIR_COLUMNS, F.explode("unseen").alias("basket"))
    for item_col in _PAIR_COLUMNS:
        matches = matches.join(
            baskets.large.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "semi",
        )
    return (
        union_all([candidates, _count(matches)])
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
