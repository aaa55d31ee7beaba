"""Job entry points that run the data quality checks on a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_all
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.marts import monthly_revenue
from tillhouse.plans.silver import load_star, read_star
from tillhouse.plans.tables import FACT, REVENUE_MONTHLY
from tillhouse.plans.workspace import create_empty_warehouse, existing_warehouse
from tillhouse.quality import audits, deliveries, feed, spelling
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_archive, read_lines
from tillhouse.sources.schemas import LINE_COLUMNS


def csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that permissive parsing would silently corrupt, and store the rest as typed rows."""
    warehouse = create_empty_warehouse(spark)
    feed.validate_files(warehouse, read_archive(spark, data_dir))
    return warehouse.read(feed.QUARANTINE)


def line_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise stock codes, descriptions and countries that differ only in case, padding or Unicode form."""
    return spelling.standardise(
        create_empty_warehouse(spark), read_lines(spark, data_dir)
    )


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null count, distinct count, range and most frequent value."""
    return feed.profile_columns(read_lines(spark, data_dir), LINE_COLUMNS)


def delivery_quality(
    spark: SparkSession, data_dir: str, allowed_delay_days: int = 7
) -> DataFrame:
    """Count incomplete, anomalous and late-arriving lines per delivery to detect a bad feed."""
    return deliveries.count_issues_per_delivery(
        read_lines(spark, data_dir), allowed_delay_days
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag in days, to determine when a day's metrics can be considered final."""
    return deliveries.summarize_arrival_delays(read_lines(spark, data_dir))


def invoice_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the first and last delivery of each re-sent invoice by product."""
    return deliveries.diff_resent_invoices(read_lines(spark, data_dir))


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with an inconsistent day, customer or country, which some reports double-count."""
    return feed.find_conflicting_invoices(read_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that were loaded more than once, with the revenue by which they inflate the marts."""
    return feed.find_duplicates(read_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find sales lines priced far from their product's median, which suggests data entry errors."""
    return feed.find_price_outliers(read_lines(spark, data_dir), factor)


def scd2_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with an invalid SCD2 history across all four dimensions."""
    warehouse = existing_warehouse(spark, data_dir)

    def audit_dimension(dimension: Dimension) -> DataFrame:
        return audits.find_invalid_histories(warehouse.read(dimension.table), dimension)

    return union_all(run_concurrently(spark, audit_dimension, DIMENSIONS))


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table for foreign keys that are null, orphaned or reference closed dimension versions."""
    warehouse = existing_warehouse(spark, data_dir)
    fact = warehouse.read(FACT)
    return union_all(
        audits.summarize_key_statuses(fact, warehouse.read(dimension.table), dimension)
        for dimension in DIMENSIONS
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and monthly mart, then reconcile line counts and revenue across layers by month."""
    warehouse = create_empty_warehouse(spark)
    lines = read_lines(spark, data_dir)
    load_time = datetime.now(UTC)
    load_star(warehouse, lines, load_time)
    star = read_star(warehouse)
    return audits.reconcile(
        lines,
        star.fact,
        warehouse.store(REVENUE_MONTHLY, monthly_revenue(star.fact, star.dates)),
    )
