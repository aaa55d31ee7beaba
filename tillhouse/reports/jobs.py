"""Job entry points that run the reports on a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import rfm
from tillhouse.plans.silver import read_star
from tillhouse.plans.tables import DIM_COUNTRY, DIM_CUSTOMER, DIM_DATE, FACT
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.reports import (
    customers,
    estimates,
    extract,
    orders,
    prices,
    products,
    revenue,
    segments,
)
from tillhouse.sources.inputs import read_lines


def fact_date_range_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 9, 1),
    last_day: date = date(2019, 9, 30),
) -> DataFrame:
    """Store the fact table partitioned by day, then report daily revenue per country for a date range."""
    warehouse = existing_warehouse(spark, data_dir)
    fact = warehouse.store(FACT, warehouse.read(FACT))
    return revenue.daily_by_country(
        fact, warehouse.read(DIM_COUNTRY), first_day, last_day
    )


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the denormalised star schema with customer segments, for dashboards that cannot join."""
    warehouse = existing_warehouse(spark, data_dir)
    return warehouse.store(extract.SALES_EXTRACT, extract.flatten(read_star(warehouse)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, quarter and month, per country and overall, with all subtotals in one table."""
    warehouse = existing_warehouse(spark, data_dir)
    return revenue.rollup(
        warehouse.read(FACT), warehouse.read(DIM_DATE), warehouse.read(DIM_COUNTRY)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with year-to-date totals and month-over-month and year-over-year growth."""
    return revenue.monthly_trend(read_lines(spark, data_dir))


def revenue_daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per country with rolling 7-day and 28-day revenue and 28-day active customers."""
    return revenue.rolling_by_country(read_lines(spark, data_dir))


def top_products_by_country_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue for each country and month."""
    return products.best_sellers(read_lines(spark, data_dir), count)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(read_lines(spark, data_dir))


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per product net of cancellations, which the marts exclude rather than subtract."""
    return products.net_revenue(read_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's modal price over time, showing when and by how much it was repriced."""
    return prices.price_periods(read_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into gained and lost products, volume and price effects."""
    return prices.monthly_bridge(read_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its customer, timestamp, size and value."""
    return orders.invoice_summaries(read_lines(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale that it most likely reverses."""
    return orders.match_cancellations(read_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and revenue by first-purchase month."""
    return customers.summarize_cohorts(read_lines(spark, data_dir))


def customer_flows_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month."""
    return customers.monthly_flows(read_lines(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repeat customer's typical purchase interval and whether their next purchase is overdue."""
    return customers.purchase_gaps(read_lines(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts, revenue and average purchase metrics by published segment and home country."""
    fact, dim_customer, dim_date = map(
        existing_warehouse(spark, data_dir).read, (FACT, DIM_CUSTOMER, DIM_DATE)
    )
    return segments.summarize_by_home_country(
        rfm.segments(rfm.get_purchases(fact, dim_customer, dim_date)), dim_customer
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2020, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Count customer transitions between segments since the given date."""
    return segments.count_segment_transitions(read_lines(spark, data_dir), since)


def segment_top_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each segment's top products by spend, for campaign targeting."""
    return segments.top_products_by_segment(read_lines(spark, data_dir), count)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's RFM metrics and scores."""
    return segments.monthly_snapshots(read_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices by month and country, with totals."""
    return estimates.active_customers(read_lines(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per month."""
    return estimates.invoice_quantiles(read_lines(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the most frequent products with their estimated line counts."""
    return estimates.frequent_products(read_lines(spark, data_dir), min_share)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quintile cutoffs, giving equal values equal scores."""
    return estimates.quintile_scores(read_lines(spark, data_dir))
