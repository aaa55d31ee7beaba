"""Revenue reports by time period and country.

Window functions run on daily or monthly aggregates, so the date range bounds their partition size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lines import all_not_null, sales
from tillhouse.functions.money import safe_divide, to_cents, total
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.plans.tables import INVOICE_DAY
from tillhouse.session import materialize


def daily_by_country(
    fact: DataFrame, countries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate lines, invoices and revenue by day and current country, pruning partitions outside the date range."""
    filtered = fact.where(F.col(INVOICE_DAY).between(first_day, last_day))
    filtered = filtered.select(INVOICE_DAY, "country_key", "invoice", "revenue")
    joined = lookup_join(
        filtered,
        countries.where("is_current").select("country_key", "country_name"),
        ["country_key"],
    )
    return joined.groupBy(INVOICE_DAY, "country_name").agg(
        F.count("*").alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        to_cents(F.sum("revenue")).alias("total_revenue"),
    )


def rollup(fact: DataFrame, dates: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up revenue by month, quarter, year and all time, both per country and across countries.

    The grouping sets expand each input row into eight. Invoices with a single day and country are additive at
    every level, so they are pre-aggregated; only the few remaining invoices need a distinct count at each level.
    """
    periods = ["year", "quarter", "month"]
    lookups = {
        "date_key": dates.where("is_current").select("date_key", *periods),
        "country_key": countries.where("is_current").select(
            "country_key", "country_name"
        ),
    }
    invoice_parts = fact.groupBy(*lookups, "invoice").agg(
        F.count("*").alias("lines"), F.sum("revenue").alias("revenue")
    )
    is_split = F.count("*").over(Window.partitionBy("invoice")) > 1
    pre_aggregated = materialize(
        invoice_parts.withColumn("split_invoice", F.when(is_split, F.col("invoice")))
        .groupBy(*lookups, "split_invoice")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.count_if(F.isnull("split_invoice") & all_not_null("invoice")).alias(
                "whole_invoices"
            ),
        )
    )
    grouping_sets = [
        [*periods[:depth], *country]
        for depth in range(len(periods) + 1)
        for country in ([], ["country_name"])
    ]
    time_level = F.coalesce(
        *[F.when(F.grouping(period) == 0, period) for period in reversed(periods)],
        F.lit("all"),
    )
    return (
        lookup_join_all(pre_aggregated, lookups)
        .groupingSets(grouping_sets, *periods, "country_name")
        .agg(
            time_level.alias("time_level"),
            (F.grouping("country_name") == 0).alias("by_country"),
            F.sum("lines").alias("lines"),
            (F.sum("whole_invoices") + F.count_distinct("split_invoice")).alias(
                "invoices"
            ),
            to_cents(F.sum("revenue")).alias("total_revenue"),
        )
        .select(
            "time_level",
            "by_country",
            *periods,
            "country_name",
            "lines",
            "invoices",
            "total_revenue",
        )
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return monthly revenue, invoice and customer counts, with year-to-date revenue and MoM and YoY growth."""
    monthly = sales(lines, "invoice_date").groupBy(
        F.year("day").alias("year"), F.month("day").alias("month")
    )
    monthly = monthly.agg(
        total("revenue").alias("revenue"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # Shift revenue forward by calendar months rather than by rows, so comparing with a missing month yields null.
    target_month = F.add_months(
        F.make_date("year", "month", F.lit(1)), F.col("months_ago")
    )
    with_offsets = monthly.withColumn("months_ago", F.explode(F.lit([0, 1, 12])))

    def get_metric(column: str, months_ago: int = 0) -> Column:
        return F.max(F.when(F.col("months_ago") == months_ago, F.col(column)))

    with_growth = with_offsets.groupBy(
        F.year(target_month).alias("year"), F.month(target_month).alias("month")
    ).agg(
        *[
            get_metric(column).alias(column)
            for column in ("revenue", "invoices", "customers")
        ],
        (safe_divide(get_metric("revenue"), get_metric("revenue", 1)) - 1).alias(
            "mom_growth"
        ),
        (safe_divide(get_metric("revenue"), get_metric("revenue", 12)) - 1).alias(
            "yoy_growth"
        ),
    )
    return with_growth.where(all_not_null("revenue")).select(
        "year",
        "month",
        to_cents("revenue").alias("total_revenue"),
        "invoices",
        "customers",
        to_cents(
            F.sum("revenue").over(Window.partitionBy("year").orderBy("month"))
        ).alias("ytd_revenue"),
        "mom_growth",
        "yoy_growth",
    )


def rolling_by_country(lines: DataFrame) -> DataFrame:
    """Return daily, 7-day and 28-day revenue and exact 28-day active customers per country and trading day.

    A customer is active from a purchase until their next one or for 28 days, whichever comes first. Emitting +1 at
    the start of each interval and -1 at its end turns the rolling distinct count into a running sum.
    """
    sales_lines = sales(lines, "invoice_date")
    customer_days = sales_lines.groupBy("country", "customer_id", "day").agg(
        total("revenue").alias("revenue")
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("country", "customer_id").orderBy("day")
    )
    delta = all_not_null("customer_id").cast("int")
    start_event = F.struct("day", "revenue", delta.alias("change"))
    end_event = F.struct(
        F.col("until").alias("day"),
        F.lit(None).alias("revenue"),
        (-delta).alias("change"),
    )
    daily_totals = (
        customer_days.withColumn(
            "until", F.least(next_purchase_day, F.date_add("day", 28))
        )
        .select("country", F.inline(F.array(start_event, end_event)))
        .groupBy("country", "day")
        .agg(F.sum("revenue").alias("revenue"), F.sum("change").alias("change"))
    )
    window = Window.partitionBy("country").orderBy("day_number")
    rolling_totals = daily_totals.withColumn("day_number", F.unix_date("day")).select(
        "country",
        F.col("day").alias("invoice_day"),
        to_cents("revenue").alias("day_revenue"),
        to_cents(F.sum("revenue").over(window.rangeBetween(-6, 0))).alias("revenue_7d"),
        to_cents(F.sum("revenue").over(window.rangeBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        F.sum("change").over(window).alias("customers_28d"),
    )
    return rolling_totals.where(all_not_null("day_revenue"))
