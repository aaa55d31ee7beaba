"""RFM segment reports: customer summaries, top products and changes over time."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, truncate_to_month
from tillhouse.functions.lines import sales
from tillhouse.functions.money import safe_divide, to_cents, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_group, top_n_per_group
from tillhouse.plans import rfm
from tillhouse.session import run_concurrently, materialize


def summarize_by_home_country(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue, and average recency and frequency by segment and current customer country."""
    current_customers = first_per_group(
        customers.where("is_current"), ["customer_id"], [F.desc("customer_key")]
    )
    summary = (
        segments.join(current_customers, "customer_id", "left")
        .groupBy("segment", F.col("country_name").alias("home_country"))
        .agg(
            F.count("*").alias("customers"),
            to_cents(F.sum("monetary")).alias("total_revenue"),
            F.avg("recency").alias("avg_recency"),
            F.avg("frequency").alias("avg_frequency"),
        )
    )
    country_total = F.sum("customers").over(Window.partitionBy("home_country"))
    return summary.withColumn("country_share", safe_divide("customers", country_total))


def count_segment_transitions(lines: DataFrame, since: datetime) -> DataFrame:
    """Count customers by their segment at ``since`` and their current one. ``from_segment`` is null for new customers."""
    periods = {
        "from_segment": lines.where(F.col("invoice_date") < timestamp_literal(since)),
        "to_segment": lines,
    }

    def assign_segments(period: str) -> DataFrame:
        return rfm.segments(sales(periods[period]), rfm.DOCUMENTED_SCORING).select(
            "customer_id", F.col("segment").alias(period)
        )

    previous, current = run_concurrently(lines.sparkSession, assign_segments, periods)
    transitions = (
        current.join(previous, "customer_id", "left")
        .groupBy(*periods)
        .agg(F.count("*").alias("customers"))
    )
    return transitions.withColumn(
        "share",
        safe_divide(
            "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
        ),
    )


def top_products_by_segment(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each segment's top ``count`` products by revenue, with the number of buyers in that segment."""
    segments = materialize(
        rfm.segments(sales(lines), rfm.DOCUMENTED_SCORING).select(
            "customer_id", "segment"
        )
    )
    grouped_sales = sales(lines, "customer_id", "stock_code").groupBy(
        "customer_id", "stock_code"
    )
    totals = (
        lookup_join(
            grouped_sales.agg(total("revenue").alias("revenue")),
            segments,
            ["customer_id"],
            "inner",
        )
        .groupBy("segment", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("buyers"))
    )
    return top_n_per_group(
        totals, ["segment"], [F.desc("revenue"), "stock_code"], count
    ).select(
        "segment",
        "place",
        "stock_code",
        to_cents("revenue").alias("total_revenue"),
        "buyers",
    )


def monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute customer RFM metrics and scores as of the end of each month with sales. Recent buyers score high.

    The input is scanned once. Each customer's running totals are forward-filled across snapshots until their next
    purchase. An invoice that spans multiple months counts towards frequency in its first month.
    """
    invoices = (
        sales(lines, "customer_id", "invoice_date")
        .groupBy(
            "customer_id",
            "invoice",
            F.add_months(truncate_to_month("day"), 1).alias("counts_from"),
        )
        .agg(F.max("day").alias("last_day"), total("revenue").alias("revenue"))
        .withColumn(
            "first_counted",
            F.min("counts_from").over(Window.partitionBy("customer_id", "invoice")),
        )
    )
    monthly_metrics = invoices.groupBy("customer_id", "counts_from").agg(
        F.max("last_day").alias("last_day"),
        F.count_if(F.col("counts_from") == F.col("first_counted")).alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    window = Window.partitionBy("customer_id").orderBy("counts_from")
    running_totals = {
        metric: F.sum(metric).over(window) for metric in ("frequency", "monetary")
    }
    history = materialize(
        monthly_metrics.withColumns(
            {**running_totals, "counts_until": F.lead("counts_from").over(window)}
        )
    )

    snapshot_dates = history.agg(F.collect_set("counts_from")).scalar()
    start = F.col("counts_from")
    end = F.col("counts_until")
    dates_in_range = F.filter(
        "snapshot_dates", lambda day: (day >= start) & (end.isNull() | (day < end))
    )
    snapshots = history.withColumn("snapshot_dates", snapshot_dates).withColumn(
        "snapshot_date", F.explode(dates_in_range)
    )
    snapshots = snapshots.withColumn("recency", F.datediff("snapshot_date", "last_day"))
    return rfm.scores(snapshots, recent_scores_high=True, period="snapshot_date")
