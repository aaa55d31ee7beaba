"""Delivery checks: data quality issues, late-arriving lines and changes in re-sent invoices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.lines import (
    delay_days,
    is_cancellation,
    is_sale,
    all_not_null,
    sales,
)
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    line_revenue,
    safe_divide,
    to_cents,
    total,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.incremental import find_resent_invoices


def count_issues_per_delivery(
    lines: DataFrame, allowed_delay_days: int = 7
) -> DataFrame:
    """Count cancelled, incomplete, anomalous and late lines per delivery. A line can match several checks."""
    checks = {
        "cancelled": is_cancellation(),
        "no_invoice": F.isnull("invoice"),
        "no_product": F.isnull("stock_code"),
        "no_customer": F.isnull("customer_id"),
        "undated": F.isnull("invoice_date"),
        "no_revenue": ~all_not_null("quantity", "price"),
        "odd_sales": is_sale() & ((F.col("quantity") <= 0) | (F.col("price") <= 0)),
        "late": delay_days() > allowed_delay_days,
    }
    return lines.groupBy("ingestion_time").agg(
        F.count("*").alias("lines"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        F.max(delay_days()).alias("max_delay_days"),
    )


def summarize_arrival_delays(lines: DataFrame) -> DataFrame:
    """Aggregate sales by invoice month and ``delay_days``, with the cumulative share of each month's lines."""
    arrivals = (
        sales(lines, "invoice_date")
        .groupBy(
            truncate_to_month("day").alias("month_start"),
            delay_days().alias("delay_days"),
        )
        .agg(
            F.count("*").alias("lines"),
            to_cents(total("revenue")).alias("total_revenue"),
        )
    )
    month_window = Window.partitionBy("month_start")
    cumulative_lines = F.sum("lines").over(month_window.orderBy("delay_days"))
    return arrivals.withColumn(
        "arrived_share",
        safe_divide(cumulative_lines, F.sum("lines").over(month_window)),
    )


def diff_resent_invoices(lines: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between each invoice's first and last delivery.

    A product has changed if its units or revenue differ. Intermediate deliveries are ignored.
    """
    is_first = F.col("ingestion_time") == F.col("first_sent")
    is_last = F.col("ingestion_time") == F.col("last_sent")
    old_units = total("quantity", where=is_first)
    new_units = total("quantity", where=is_last)
    revenue_change = total(line_revenue(), where=is_last) - total(
        line_revenue(), where=is_first
    )
    status = (
        F.when(~F.some(is_first), "added")
        .when(~F.some(is_last), "removed")
        .when((old_units != new_units) | (revenue_change != 0), "changed")
    )
    projected_lines = lines.select(
        "invoice", "stock_code", "quantity", "price", "ingestion_time"
    )
    return (
        lookup_join(projected_lines, find_resent_invoices(lines), ["invoice"], "inner")
        .where(is_first | is_last)
        .groupBy("invoice", "stock_code", "first_sent", "last_sent")
        .agg(
            status.alias("status"),
            old_units.alias("old_units"),
            new_units.alias("new_units"),
            revenue_change.cast(AMOUNT_TYPE).alias("revenue_change"),
        )
        .where(all_not_null("status"))
    )
