"""Revenue marts by month, product and country.

The fact table is pre-aggregated by surrogate key before each dimension join, so the joins process one row per key
regardless of skew. Revenue on null, unknown or closed keys is kept in a null group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents


def invoice_revenue(fact: DataFrame) -> DataFrame:
    """Sum unrounded ``revenue`` across products, grouped by invoice and the customer, country and date keys."""
    return fact.groupBy("invoice", "customer_key", "country_key", "date_key").agg(
        F.sum("revenue").alias("revenue")
    )


def revenue_by(
    fact: DataFrame, versions: DataFrame, key_col: str, *attributes: str
) -> DataFrame:
    """Sum unrounded ``revenue`` by the ``attributes`` of a dimension's current versions."""
    per_key = fact.groupBy(key_col).agg(F.sum("revenue").alias("revenue"))
    joined = per_key.join(versions.where("is_current"), key_col, "left")
    return joined.groupBy(*attributes).agg(F.sum("revenue").alias("revenue"))


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return revenue per calendar month, newest first, with undated revenue last."""
    return _round_revenue(
        revenue_by(fact, dates, "date_key", "year", "month").orderBy(
            F.desc("year"), F.desc("month")
        )
    )


def top_products(fact: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties by ascending stock code."""
    per_product = revenue_by(fact, products, "product_key", "stock_code", "description")
    return _round_revenue(
        per_product.orderBy(F.desc("revenue"), "stock_code", "description").limit(count)
    )


def country_revenue(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Return revenue per country of sale, highest first."""
    per_country = revenue_by(fact, countries, "country_key", "country_name")
    return _round_revenue(per_country.orderBy(F.desc("revenue"), "country_name"))


def _round_revenue(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_revenue", to_cents("revenue")).drop("revenue")
