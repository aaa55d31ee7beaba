"""Job entry points that run the warehouse loads against a data directory.

Each job runs in a new warehouse under the cluster's shared directory and never modifies its input. The
``prior_*`` input tables hold the warehouse state from previous loads.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, truncate_to_month, utc_day
from tillhouse.functions.lines import sales
from tillhouse.functions.money import line_revenue, to_cents
from tillhouse.operators import history
from tillhouse.operators.joins import join_on
from tillhouse.plans import (
    compaction,
    incremental,
    inventory,
    maintenance,
    marts,
    migration,
    retention,
    rfm,
    tables,
)
from tillhouse.plans.bronze import load_bronze, with_audit_columns
from tillhouse.plans.dimensions import (
    COUNTRY,
    CUSTOMER,
    DATE,
    PRODUCT,
    Dimension,
    load_dimension,
    get_attributes_per_delivery,
)
from tillhouse.plans.gold import load_gold
from tillhouse.plans.nightly import refresh_incrementally
from tillhouse.plans.refresh import refresh
from tillhouse.plans.settings import Settings
from tillhouse.plans.silver import load_silver, load_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.plans.workspace import create_empty_warehouse, existing_warehouse
from tillhouse.session import materialize, new_work_folder
from tillhouse.sources.inputs import read_archive, read_lines
from tillhouse.sources.invoice_csv import restore_files
from tillhouse.sources.schemas import TableSpec

# Default load times: the night after the last batch of typed lines, and the night after the last raw file.
LINES_LOADED_AT = datetime(2021, 2, 2, tzinfo=UTC)
FILES_LOADED_AT = datetime(2021, 5, 2, tzinfo=UTC)

_MART_KEYS = ("year", "month", "stock_code")


# Layer loads


def bronze_ingest(
    spark: SparkSession, data_dir: str, load_time: datetime = FILES_LOADED_AT
) -> DataFrame:
    """Load the raw files into the day-partitioned bronze table and publish it."""
    warehouse = create_empty_warehouse(spark)
    load_bronze(warehouse, _prepare_raw_files(spark, data_dir), load_time)
    return warehouse.read(tables.BRONZE)


def silver_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Load invoice lines into the existing star schema, publish it, and return the new fact table."""
    warehouse = existing_warehouse(spark, data_dir)
    load_silver(warehouse, read_lines(spark, data_dir), load_time)
    return warehouse.read(tables.FACT)


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the four marts from the existing star schema, and return the union of their rows."""
    warehouse = existing_warehouse(spark, data_dir)
    load_gold(warehouse)
    return inventory.read_mart_rows(
        warehouse, *_MART_KEYS, "description", "country_name", "customer_id", "segment"
    )


def full_refresh(
    spark: SparkSession, data_dir: str, load_time: datetime = FILES_LOADED_AT
) -> DataFrame:
    """Load all three layers of an empty warehouse from the raw files and return the published RFM segments."""
    warehouse = refresh(
        spark,
        _prepare_raw_files(spark, data_dir),
        create_empty_warehouse(spark).root,
        load_time,
    )
    return spark.table(warehouse.served_name(tables.RFM_ANALYSIS))


def full_refresh_rerun(
    spark: SparkSession, data_dir: str, load_time: datetime = FILES_LOADED_AT
) -> DataFrame:
    """Run two consecutive nightly refreshes of one warehouse and return statistics for each published table."""
    input_path = _prepare_raw_files(spark, data_dir)
    root = create_empty_warehouse(spark).root
    refresh(spark, input_path, root, load_time)
    return inventory.get_published_table_stats(
        refresh(spark, input_path, root, load_time + timedelta(days=1))
    )


def full_refresh_restart(
    spark: SparkSession, data_dir: str, load_time: datetime = FILES_LOADED_AT
) -> DataFrame:
    """Resume a refresh interrupted after the customer dimension and return all versions with fact row counts."""
    input_path = _prepare_raw_files(spark, data_dir)
    warehouse = existing_warehouse(spark, data_dir)
    load_bronze(warehouse, input_path, load_time)
    load_dimension(warehouse, CUSTOMER, warehouse.read(tables.BRONZE), load_time)
    return inventory.read_dimension_versions(
        refresh(spark, input_path, warehouse.root, load_time, warehouse.settings)
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, load_time: datetime = FILES_LOADED_AT
) -> DataFrame:
    """Load the raw files into the existing warehouse in two nightly batches and return marts covering all sales."""
    warehouse = existing_warehouse(spark, data_dir)
    landing_dir = new_work_folder(spark, "files")
    for day_offset in range(2):
        restore_files(
            read_archive(spark, data_dir).where(
                F.pmod(F.xxhash64("file_name"), 2) == day_offset
            ),
            landing_dir,
        )
        refresh_incrementally(
            warehouse, landing_dir, load_time + timedelta(days=day_offset)
        )
    return inventory.read_mart_rows(
        warehouse,
        *_MART_KEYS,
        "country_name",
        "customer_id",
        "recency",
        "frequency",
        "segment"
    )


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the existing star schema, republish over it, and return the serving table layouts."""
    warehouse = existing_warehouse(spark, data_dir)
    star_tables = {spec: warehouse.read(spec) for spec in tables.SILVER}
    for _ in range(2):
        warehouse.store_all(star_tables)
        warehouse.publish(*star_tables)
    return inventory.get_published_table_layouts(warehouse)


# Initial loads of individual tables


def dim_customer(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Create the customer dimension with each customer's latest country and surrogate keys in ID order."""
    return _run_dimension_load(
        create_empty_warehouse(spark), CUSTOMER, data_dir, load_time
    )


def dim_product(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Create the product dimension with each stock code's latest description and surrogate keys in code order."""
    return _run_dimension_load(
        create_empty_warehouse(spark), PRODUCT, data_dir, load_time
    )


def dim_country(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Create the country dimension with surrogate keys in name order."""
    return _run_dimension_load(
        create_empty_warehouse(spark), COUNTRY, data_dir, load_time
    )


def dim_date(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Create the date dimension from the observed invoice days, with surrogate keys in date order."""
    return _run_dimension_load(create_empty_warehouse(spark), DATE, data_dir, load_time)


def fact_transaction(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Create the star schema and return one fact row per sales line, with dimension keys, revenue and a sequential key."""
    warehouse = create_empty_warehouse(spark)
    lines = read_lines(spark, data_dir)
    load_star(warehouse, lines, load_time)
    return warehouse.read(tables.FACT)


# Individual marts


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue by calendar month, newest first."""
    warehouse = existing_warehouse(spark, data_dir)
    mart = marts.monthly_revenue(
        warehouse.read(tables.FACT), warehouse.read(tables.DIM_DATE)
    )
    return _write_mart(warehouse, tables.REVENUE_MONTHLY, mart)


def product_revenue_performance(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Write and return the top ``count`` products by revenue."""
    warehouse = existing_warehouse(spark, data_dir)
    mart = marts.top_products(
        warehouse.read(tables.FACT), warehouse.read(tables.DIM_PRODUCT), count
    )
    return _write_mart(warehouse, tables.TOP_PRODUCTS, mart)


def revenue_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue by country of sale, highest first."""
    warehouse = existing_warehouse(spark, data_dir)
    mart = marts.country_revenue(
        warehouse.read(tables.FACT), warehouse.read(tables.DIM_COUNTRY)
    )
    return _write_mart(warehouse, tables.REVENUE_COUNTRY, mart)


def rfm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's recency, frequency and monetary (RFM) metrics, quintiles and segment."""
    warehouse = existing_warehouse(spark, data_dir)
    fact, customers, dates = map(
        warehouse.read, (tables.FACT, tables.DIM_CUSTOMER, tables.DIM_DATE)
    )
    return warehouse.store(
        tables.RFM_ANALYSIS, rfm.segments(rfm.get_purchases(fact, customers, dates))
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per customer directly from invoice lines, for use as model features."""
    return rfm.compute_rfm_metrics(sales(read_lines(spark, data_dir))).withColumn(
        "monetary", to_cents("monetary")
    )


def rfm_segments_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM segments with the documented scoring: recent buyers score high and anonymous sales are excluded."""
    return rfm.segments(sales(read_lines(spark, data_dir)), rfm.DOCUMENTED_SCORING)


# SCD2 dimension history


def scd2_customer_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Upsert into the customer dimension, creating a new version for every customer in the load."""
    return _run_dimension_load(
        existing_warehouse(spark, data_dir), CUSTOMER, data_dir, load_time
    )


def scd2_product_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Upsert into the product dimension, creating a new version for every stock code in the load."""
    return _run_dimension_load(
        existing_warehouse(spark, data_dir), PRODUCT, data_dir, load_time
    )


def scd2_country_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Upsert into the country dimension, creating a new version for every country in the load."""
    return _run_dimension_load(
        existing_warehouse(spark, data_dir), COUNTRY, data_dir, load_time
    )


def scd2_date_upsert(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Upsert into the date dimension, leaving exactly one current version for every date in the load."""
    return _run_dimension_load(
        existing_warehouse(spark, data_dir), DATE, data_dir, load_time
    )


def scd2_changed_only(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Upsert into the customer dimension, creating versions only for new customers and country changes."""
    return _run_dimension_load(
        existing_warehouse(spark, data_dir, Settings(changed_only=True)),
        CUSTOMER,
        data_dir,
        load_time,
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer country history from all historical batches in one pass."""
    observations = get_attributes_per_delivery(
        read_lines(spark, data_dir), "customer_id", "country"
    ).withColumnRenamed("country", "country_name")
    versions = history.backfill_history(
        CUSTOMER.table.empty(spark), observations, CUSTOMER.shape
    )
    return create_empty_warehouse(spark).store(CUSTOMER.table, versions)


def scd2_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2019, 8, 15, tzinfo=UTC),
    new: datetime = datetime(2019, 12, 2, tzinfo=UTC),
) -> DataFrame:
    """Compare two point-in-time snapshots of the product dimension."""
    return maintenance.snapshot_diff(
        existing_warehouse(spark, data_dir).read(PRODUCT.table), PRODUCT.shape, old, new
    )


def scd2_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse redundant customer versions and remap the fact table's foreign keys to the remaining versions."""
    return maintenance.compact_dimension(existing_warehouse(spark, data_dir), CUSTOMER)


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the product history so each stock code has one current version and no gaps or overlaps."""
    return maintenance.repair_dimension(existing_warehouse(spark, data_dir), PRODUCT)


def fact_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dimension histories and remap every fact row to current versions so the marts can attribute its revenue."""
    return maintenance.repair_fact_keys(existing_warehouse(spark, data_dir))


def revenue_by_home_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer country as of the sale date."""
    warehouse = existing_warehouse(spark, data_dir)
    return maintenance.revenue_by_home_country(
        warehouse.read(tables.FACT), warehouse.read(CUSTOMER.table)
    )


# Incremental loads


def fact_incremental_append(
    spark: SparkSession, data_dir: str, load_time: datetime = LINES_LOADED_AT
) -> DataFrame:
    """Partition the existing fact table by day, append new sales without a rebuild, and return the full table."""
    warehouse = existing_warehouse(spark, data_dir)
    warehouse.table(tables.FACT).consolidate()
    incremental.append_to_fact(warehouse, read_lines(spark, data_dir), load_time)
    return warehouse.read(tables.FACT)


def fact_late_day_reload(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2021, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write sales ingested before ``since``, reload partitions affected by later sales, and return a daily summary."""
    lines = read_lines(spark, data_dir)
    table = create_empty_warehouse(spark).table(incremental.DAILY_SALES)
    table.replace(
        incremental.build_daily_sales(
            lines.where(F.col("ingestion_time") < timestamp_literal(since))
        )
    )
    incremental.reload_days(table, lines, since)
    return incremental.summarize_reloaded_days(table.read(), since)


def invoice_resend_merge(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2020, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Write lines ingested before ``since``, then upsert the rest. A resent invoice replaces its previous lines."""
    lines = read_lines(spark, data_dir)
    is_new = F.col("ingestion_time") >= timestamp_literal(since)
    table = create_empty_warehouse(spark).table(incremental.LATEST_LINES)
    incremental.merge_resent_invoices(table, lines.where(~is_new))
    incremental.merge_resent_invoices(table, lines.where(is_new))
    return table.read().drop("load_day")


def revenue_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly mart from the input batches and report how late-arriving lines restated closed months."""
    ledger = incremental.restate_monthly_revenue(
        create_empty_warehouse(spark), read_lines(spark, data_dir)
    )
    return incremental.summarize_restatements(ledger)


# Maintenance


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Append monthly batches to bronze, compact it, and return partition stats with before and after file counts."""
    warehouse = create_empty_warehouse(spark)
    ingestion_time = F.col("ingestion_time")
    bronze = warehouse.table(tables.BRONZE)
    load_month = truncate_to_month(utc_day(ingestion_time))
    lines = with_audit_columns(read_lines(spark, data_dir), ingestion_time)
    months = sorted(month for (month,) in lines.select(load_month).distinct().collect())
    for start, end in zip_longest(months, months[1:]):
        bronze.append(
            lines.where(
                (ingestion_time >= timestamp_literal(start))
                & (ingestion_time < timestamp_literal(end) if end else F.lit(True))
            )
        )

    def get_file_counts(alias: str) -> DataFrame:
        return compaction.get_partition_sizes(bronze).select(
            tables.INVOICE_DAY, F.col("files").alias(alias)
        )

    counts_before = get_file_counts("files_before")
    compaction.compact_table(warehouse, tables.BRONZE, target_bytes)
    daily_stats = (
        bronze.read_or_empty()
        .groupBy(tables.INVOICE_DAY)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(load_month).alias("loads"),
            to_cents(F.sum(line_revenue())).alias("total_amount"),
        )
    )
    for counts in (counts_before, get_file_counts("files_after")):
        daily_stats = join_on(
            daily_stats, counts, [tables.INVOICE_DAY], match_nulls=True
        )
    return daily_stats


def customer_erasure(
    spark: SparkSession, data_dir: str, active_since: date = date(2020, 2, 1)
) -> DataFrame:
    """Erase long-inactive customers from a copy of the warehouse and return the remaining row counts per customer."""
    source = existing_warehouse(spark, data_dir)
    target = create_empty_warehouse(spark)
    bronze = with_audit_columns(read_lines(spark, data_dir), F.col("ingestion_time"))
    star_tables = {
        spec: source.read(spec)
        for spec in (tables.FACT, tables.DIM_CUSTOMER, tables.DIM_DATE)
    }
    target.store_all({tables.BRONZE: bronze, **star_tables})
    retention.erase_inactive_customers(target, active_since)
    return retention.count_rows_per_customer(target)


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    source_format: str = "parquet",
    target_format: str = "orc",
) -> DataFrame:
    """Copy the existing star schema to a new location and format, verify it, and describe the published tables."""
    source = existing_warehouse(
        spark, data_dir, Settings(inherited_format=source_format)
    )
    target = create_empty_warehouse(spark, Settings(storage_format=target_format))
    differences = migration.migrate(source, target)
    # Simulate a later session that republishes the same files given only their location and format.
    reopened = Warehouse(spark, target.root, Settings(storage_format=target_format))
    for spec in tables.SILVER:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": target.served_name(spec)})
    reopened.publish(*tables.SILVER)
    return migration.describe_published_copy(reopened, differences)


def _prepare_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a new working directory and return its path."""
    landing_dir = new_work_folder(spark, "files")
    restore_files(read_archive(spark, data_dir), landing_dir)
    return landing_dir


def _run_dimension_load(
    warehouse: Warehouse, dimension: Dimension, data_dir: str, load_time: datetime
) -> DataFrame:
    load_dimension(
        warehouse, dimension, read_lines(warehouse.spark, data_dir), load_time
    )
    return warehouse.read(dimension.table)


def _write_mart(warehouse: Warehouse, spec: TableSpec, mart: DataFrame) -> DataFrame:
    """Write a mart and return it in its original sort order, which the stored table does not preserve."""
    mart = materialize(mart)
    warehouse.table(spec).replace(mart)
    return mart
