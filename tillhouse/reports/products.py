"""Product reports: best sellers, ABC classification and revenue net of cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.lines import is_cancellation, is_sale, all_not_null, sales
from tillhouse.functions.money import line_revenue, safe_divide, to_cents, total
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.sequences import SkewAwareWindow


def best_sellers(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per country and month, breaking ties by ascending stock code."""
    totals = (
        sales(lines, "stock_code", "invoice_date")
        .groupBy("country", truncate_to_month("day").alias("month_start"), "stock_code")
        .agg(total("revenue").alias("revenue"), total("quantity").alias("units"))
    )
    return top_n_per_group(
        totals, ["country", "month_start"], [F.desc("revenue"), "stock_code"], count
    ).select(
        "country",
        "month_start",
        "place",
        "stock_code",
        to_cents("revenue").alias("total_revenue"),
        "units",
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign class A, B or C by the revenue share of higher-ranked products."""
    revenue = F.col("revenue")
    product_totals = (
        sales(lines, "stock_code")
        .groupBy("stock_code")
        .agg(total("revenue").alias("revenue"))
        .where(revenue > 0)
    )
    window = SkewAwareWindow.of(
        product_totals.withColumn("shortfall", -revenue),
        [],
        ["shortfall", "stock_code"],
    )
    ranked = (
        window.with_sum_before("products_above", F.lit(1))
        .with_sum_before("revenue_above", revenue)
        .rows()
    )
    ranked = ranked.withColumn(
        "all_revenue", window.rows().agg(F.sum("revenue")).scalar()
    )

    scaled_above = F.col("revenue_above") * 100
    grand_total = F.col("all_revenue")
    abc_class = F.when(scaled_above < grand_total * a_percent, "A").when(
        scaled_above < grand_total * b_percent, "B"
    )
    return ranked.select(
        "stock_code",
        (F.col("products_above") + 1).alias("place"),
        to_cents(revenue).alias("total_revenue"),
        safe_divide(F.col("revenue_above") + revenue, grand_total).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def net_revenue(lines: DataFrame) -> DataFrame:
    """Return sales, cancellations and net revenue per product. Cancellations keep their sign, usually negative."""
    products = (
        lines.where(all_not_null("invoice"))
        .withColumn("revenue", line_revenue())
        .groupBy("stock_code")
    )
    return products.agg(
        total("quantity", where=is_sale()).alias("sold_units"),
        total("quantity", where=is_cancellation()).alias("cancelled_units"),
        to_cents(total("revenue", where=is_sale())).alias("sold_revenue"),
        to_cents(total("revenue", where=is_cancellation())).alias("cancelled_revenue"),
        to_cents(total("revenue")).alias("net_revenue"),
    ).withColumn("cancel_rate", safe_divide(-F.col("cancelled_units"), "sold_units"))
