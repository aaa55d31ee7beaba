"""Market basket analysis. A basket is the set of stock codes on one sales invoice; quantities are ignored."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import sales
from tillhouse.functions.money import safe_divide
from tillhouse.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_baskets,
    count_baskets_per_item,
)
from tillhouse.operators.graph import page_rank
from tillhouse.operators.joins import lookup_join_all
from tillhouse.session import materialize


def find_pairs_with_totals(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs with each item's total basket count as ``baskets_a`` and ``baskets_b``."""
    baskets = build_baskets(items, min_baskets)
    basket_counts = materialize(count_baskets_per_item(baskets))
    lookups = {
        "item_a": basket_counts.toDF("item_a", "baskets_a"),
        "item_b": basket_counts.toDF("item_b", "baskets_b"),
    }
    return lookup_join_all(materialize(find_frequent_pairs(baskets)), lookups)


def compute_pair_metrics(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return frequent product pairs with the ``confidence`` and ``lift`` of the association rule A -> B."""
    items = _get_basket_items(lines)
    confidence = safe_divide("baskets", "baskets_a")
    metrics = {
        "confidence": confidence,
        "lift": confidence * _count_baskets(items) / F.col("baskets_b"),
    }
    pairs = find_pairs_with_totals(items, min_baskets).withColumns(metrics)
    return pairs.withColumnsRenamed(
        {"item_a": "stock_code_a", "item_b": "stock_code_b"}
    )


def find_bundles(
    lines: DataFrame, min_baskets: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_baskets`` and the ``min_support`` fraction."""
    items = _get_basket_items(lines)
    total_baskets = _count_baskets(items)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    return find_frequent_itemsets(build_baskets(items, min_count)).select(
        F.col("items").alias("stock_codes"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def compute_product_centrality(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    edges = find_frequent_pairs(
        build_baskets(_get_basket_items(lines), min_baskets)
    ).toDF("a", "b", "weight")
    return page_rank(edges).withColumnRenamed("node", "stock_code")


def _get_basket_items(lines: DataFrame) -> DataFrame:
    return sales(lines, "stock_code").select(
        F.col("invoice").alias("basket"), F.col("stock_code").alias("item")
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()
