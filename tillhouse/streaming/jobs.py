"""Streaming job entry points. Each replays a data folder across stream restarts and returns the final table."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.lines import is_sale
from tillhouse.plans.dimensions import COUNTRY, CUSTOMER, PRODUCT
from tillhouse.plans.incremental import add_missing_members
from tillhouse.plans.workspace import create_empty_warehouse, existing_warehouse
from tillhouse.sources.inputs import read_archive, read_lines
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.streaming import loads, marts, matching
from tillhouse.streaming.feeds import replay_files, replay_lines

# Input columns shared by all revenue streams.
_SALE = ("invoice", "invoice_date", "quantity", "price", "ingestion_time")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into bronze as they land, each exactly once."""
    warehouse = create_empty_warehouse(spark)
    replay_files(read_archive(spark, data_dir), partial(loads.ingest_files, warehouse))
    return warehouse.table(loads.LIVE_BRONZE).read_or_empty()


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming lines as fact rows with existing dimension keys, flagging rows with unknown members."""
    warehouse = existing_warehouse(spark, data_dir)
    replay_lines(
        read_lines(spark, data_dir).drop("description"),
        partial(loads.append_facts, warehouse),
    )
    return warehouse.read(loads.LIVE_FACT).drop("resolution")


def stream_fact_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table, then load the missing dimension members and backfill the keys of unresolved rows."""
    warehouse = existing_warehouse(spark, data_dir)
    lines = read_lines(spark, data_dir)
    replay_lines(lines.drop("description"), partial(loads.append_facts, warehouse))
    add_missing_members(
        warehouse,
        lines.where(is_sale()),
        datetime.now(UTC),
        (CUSTOMER, PRODUCT, COUNTRY),
    )
    loads.resolve_facts(warehouse)
    return warehouse.read(loads.LIVE_FACT).drop("resolution")


def stream_scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of product descriptions from a stream of deliveries."""
    warehouse = create_empty_warehouse(spark)
    lines = read_lines(spark, data_dir).select(
        "stock_code", "description", "invoice_date", "ingestion_time"
    )
    replay_lines(lines, partial(loads.version_products, warehouse))
    return warehouse.read(PRODUCT.table)


def stream_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue, updating past months when late lines arrive."""
    warehouse = create_empty_warehouse(spark)
    replay_lines(
        read_lines(spark, data_dir).select(*_SALE),
        partial(marts.track_months, warehouse),
    )
    return warehouse.read(marts.LIVE_MONTHS).drop("batch")


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per country, routing lines that are over a week late to a separate table."""
    warehouse = create_empty_warehouse(spark)
    streams = partial(marts.track_days, warehouse), partial(
        marts.set_aside_late_lines, warehouse
    )
    replay_lines(read_lines(spark, data_dir), *streams)
    return warehouse.read(marts.LIVE_DAYS).drop("batch")


def stream_top_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Maintain the top ``count`` products by revenue."""
    warehouse = create_empty_warehouse(spark)
    lines = read_lines(spark, data_dir).select(*_SALE, "stock_code")
    replay_lines(lines, partial(marts.track_top_products, warehouse, count=count))
    return warehouse.read(marts.LIVE_TOP_PRODUCTS).drop("revenue").orderBy("place")


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain recency, frequency and monetary (RFM) metrics for each customer."""
    warehouse = create_empty_warehouse(spark)
    replay_lines(
        read_lines(spark, data_dir).select(*_SALE, "customer_id"),
        partial(marts.track_customers, warehouse),
    )
    return marts.read_customer_metrics(warehouse)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and redelivered lines, no matter how late the duplicates arrive."""
    warehouse = create_empty_warehouse(spark)
    replay_lines(read_lines(spark, data_dir), partial(matching.drop_copies, warehouse))
    return warehouse.read(matching.DISTINCT_LINES).select(*LINE_COLUMNS)


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that the same customer fully or partially cancels within 24 hours."""
    warehouse = create_empty_warehouse(spark)
    lines = read_lines(spark, data_dir).drop("description", "price", "country")
    replay_lines(lines, partial(matching.alert_on_quick_cancellations, warehouse))
    return warehouse.read(matching.QUICK_CANCELLATIONS)
