"""Customer acquisition, retention and churn reports.

Lines are first aggregated to one row per customer and day or month, so even the largest customer's window
partition is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, truncate_to_month
from tillhouse.functions.lines import all_not_null, sales
from tillhouse.functions.money import safe_divide, to_cents, total
from tillhouse.plans import rfm
from tillhouse.session import materialize


def summarize_cohorts(lines: DataFrame) -> DataFrame:
    """Return active customers, retention and revenue by first-purchase month and months since that month."""
    customer_months = (
        sales(lines, "customer_id", "invoice_date")
        .groupBy("customer_id", truncate_to_month("day").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    activity = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        to_cents(F.sum("revenue")).alias("total_revenue"),
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = safe_divide("active_customers", "cohort_size").alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "total_revenue",
    )


def monthly_flows(lines: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed customers for every month from the first sale to the last."""
    sales_lines = sales(lines, "customer_id", "invoice_date")
    customer_months = sales_lines.select(
        "customer_id", truncate_to_month("day").alias("month")
    ).distinct()
    prev_active_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    gap_months = F.col("pause")
    counts = materialize(
        customer_months.withColumn(
            "pause", month_index("month") - month_index(prev_active_month)
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(gap_months.isNull()).alias("new_customers"),
            F.count_if(gap_months == 1).alias("retained"),
            F.count_if(gap_months > 1).alias("returned"),
        )
    )
    month_spine = counts.agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias(
            "all"
        )
    )
    prev_counts = counts.select(
        F.add_months("month", 1).alias("month"),
        F.col("active_customers").alias("before"),
    )
    return (
        month_spine.select(F.explode("all").alias("month"))
        .join(counts, "month", "left")
        .join(prev_counts, "month", "left")
        .fillna(0)
        .withColumn("lapsed", F.col("before") - F.col("retained"))
        .drop("before")
        .withColumnRenamed("month", "month_start")
    )


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Report days between purchases per repeat customer, flagging them ``overdue`` after twice their median gap."""
    purchase_days = (
        sales(lines, "customer_id", "invoice_date")
        .select("customer_id", "day")
        .distinct()
    )
    prev_purchase_day = F.lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    gaps = purchase_days.withColumn("gap", F.datediff("day", prev_purchase_day))
    gap_stats = materialize(
        gaps.groupBy("customer_id").agg(
            F.count("*").alias("purchase_days"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_day"),
        )
    )
    repeat_customers = (
        gap_stats.where(all_not_null("max_gap"))
        .withColumn("days_since_last", rfm.recency(gap_stats))
        .drop("last_day")
    )
    return repeat_customers.withColumn(
        "overdue", F.col("days_since_last") > 2 * F.col("median_gap")
    )
