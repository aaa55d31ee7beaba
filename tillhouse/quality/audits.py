"""Warehouse audits: SCD2 history validity, referential integrity and revenue reconciliation across layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.lines import is_cancellation, all_not_null
from tillhouse.functions.money import line_revenue, to_cents, total
from tillhouse.operators.history import with_next_start
from tillhouse.operators.joins import union_all
from tillhouse.plans.dimensions import Dimension
from tillhouse.plans.tables import INVOICE_DAY

KEY_STATUSES = ("no_key", "missing", "current", "closed")


def find_invalid_histories(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Find members with overlaps or without exactly one current version. Gaps are counted but are not violations."""
    end_date = F.col("end_date")
    next_start = F.col("next_start")
    by_member = with_next_start(versions, dimension.shape).groupBy(
        dimension.shape.member
    )
    counts = by_member.agg(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.shape.member).cast("string").alias("member"),
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("open_versions"),
        F.count_if(
            all_not_null("next_start") & (end_date.isNull() | (end_date > next_start))
        ).alias("overlap_count"),
        F.count_if(end_date < next_start).alias("gap_count"),
    )
    return counts.where(
        (F.col("open_versions") != 1) | (F.col("overlap_count") > 0)
    ).drop(dimension.shape.member)


def summarize_key_statuses(
    fact: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Summarize fact rows and revenue by foreign key status: one row each for null, orphaned, current and closed."""
    key_col = dimension.shape.key
    per_key = fact.groupBy(key_col).agg(
        F.count("*").alias("rows"), F.sum("revenue").alias("revenue")
    )
    status = (
        F.when(F.isnull(key_col), "no_key")
        .when(F.isnull("is_current"), "missing")
        .when(F.col("is_current"), "current")
        .otherwise("closed")
    )
    classified = per_key.join(versions, key_col, "left").withColumn("status", status)
    all_statuses = fact.sparkSession.range(1).select(
        F.explode(F.lit(list(KEY_STATUSES))).alias("status")
    )
    return (
        union_all([classified, all_statuses])
        .groupBy(F.lit(dimension.name).alias("dimension"), "status")
        .agg(
            total("rows").alias("fact_rows"),
            F.count(key_col).alias("distinct_keys"),
            to_cents(total("revenue")).alias("total_revenue"),
        )
    )


def reconcile(lines: DataFrame, fact: DataFrame, monthly_mart: DataFrame) -> DataFrame:
    """Reconcile monthly line counts and revenue across the layers, flagging matching months as ``balanced``."""

    def aggregate_by_month(
        df: DataFrame, day: Column, revenue: Column, category: Column
    ) -> DataFrame:
        by_month = df.groupBy(
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            category.alias("part"),
        )
        return by_month.agg(
            F.count("*").alias("lines"), F.sum(revenue).alias("revenue")
        )

    def sum_measure(measure: str, *categories: str) -> Column:
        return total(measure, where=F.col("part").isin(*categories))

    line_category = (
        F.when(F.isnull("invoice"), "no_invoice")
        .when(is_cancellation(), "cancelled")
        .otherwise("sold")
    )
    monthly_totals = union_all(
        [
            aggregate_by_month(
                lines, utc_day("invoice_date"), line_revenue(), line_category
            ),
            aggregate_by_month(
                fact, F.col(INVOICE_DAY), F.col("revenue"), F.lit("fact")
            ),
            monthly_mart.withColumnRenamed("total_revenue", "revenue").withColumn(
                "part", F.lit("mart")
            ),
        ]
    )
    categories_by_prefix = {
        "bronze": ("sold", "cancelled", "no_invoice"),
        "cancelled": ("cancelled",),
        "no_invoice": ("no_invoice",),
        "fact": ("fact",),
    }
    agg_exprs = []
    for prefix, categories in categories_by_prefix.items():
        agg_exprs.append(sum_measure("lines", *categories).alias(f"{prefix}_lines"))
        agg_exprs.append(
            to_cents(sum_measure("revenue", *categories)).alias(f"{prefix}_revenue")
        )
    mart_revenue = to_cents(sum_measure("revenue", "mart"))
    is_balanced = (
        (sum_measure("lines", "sold") == sum_measure("lines", "fact"))
        & (sum_measure("revenue", "sold") == sum_measure("revenue", "fact"))
        & (mart_revenue == to_cents(sum_measure("revenue", "fact")))
    )
    by_month = monthly_totals.groupBy("year", "month")
    return by_month.agg(
        *agg_exprs, mart_revenue.alias("mart_revenue"), is_balanced.alias("balanced")
    )
