"""Group stock codes that refer to the same product, linked directly or transitively by a shared description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_sale, all_not_null
from tillhouse.functions.money import line_revenue, to_cents, total
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def group_stock_codes(lines: DataFrame) -> DataFrame:
    """Return each stock code with its group's minimum code, size and revenue.

    Only lines with a positive price create edges, because unpriced lines have stock notes instead of product names.
    Codes that share a description are connected to the minimum code for that description rather than pairwise.
    """
    name = F.when(F.col("price") > 0, F.col("description")).alias("name")
    code_names = lines.where(all_not_null("stock_code")).groupBy("stock_code", name)
    code_names = materialize(
        code_names.agg(total(line_revenue(), where=is_sale()).alias("revenue"))
    )

    edge_sources = code_names.where(all_not_null("name")).select(
        "name", F.col("stock_code").alias("a")
    )
    min_codes = (
        edge_sources.groupBy("name")
        .agg(F.min("a").alias("b"), F.count("*").alias("codes"))
        .where(F.col("codes") > 1)
    )
    components = connected_components(
        lookup_join(edge_sources, materialize(min_codes), ["name"], "inner")
    )

    codes = materialize(
        code_names.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .withColumn("component", F.coalesce("component", "stock_code"))
    )
    groups = codes.groupBy("component").agg(
        F.min("stock_code").alias("group_code"),
        F.count("*").alias("group_size"),
        to_cents(F.sum("revenue")).alias("group_revenue"),
    )
    return lookup_join(
        codes.drop("revenue"), materialize(groups), ["component"], "inner"
    ).drop("component")
