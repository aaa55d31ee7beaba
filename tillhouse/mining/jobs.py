"""Job entry points that run the product analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import baskets, code_groups
from tillhouse.sources.inputs import read_lines


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find products that are bought together, with confidence and lift, for cross-selling."""
    return baskets.compute_pair_metrics(read_lines(spark, data_dir), min_baskets)


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_support: float = 0.002,
) -> DataFrame:
    """Find all sets of products that are frequently ordered together, as bundle candidates."""
    return baskets.find_bundles(read_lines(spark, data_dir), min_baskets, min_support)


def product_centrality(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Rank products by centrality in the co-purchase graph to identify those that drive orders."""
    return baskets.compute_product_centrality(read_lines(spark, data_dir), min_baskets)


def product_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product so their revenue can be reported together."""
    return code_groups.group_stock_codes(read_lines(spark, data_dir))
