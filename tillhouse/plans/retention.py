"""Customer data retention: erase inactive customers and anonymize their sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import to_cents, total
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.gold import customer_segments
from tillhouse.plans.tables import (
    BRONZE,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT,
    INVOICE_DAY,
    RFM_ANALYSIS,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize

PII_TABLES = (BRONZE, FACT, DIM_CUSTOMER, RFM_ANALYSIS)


def erase_inactive_customers(warehouse: Warehouse, active_since: date) -> list[str]:
    """Erase customers with no bronze or fact rows on or after ``active_since``, preserving all sales and revenue.

    Active customers' rows are unchanged and the customer dimension is written after bronze and the fact table,
    so an interrupted run can be completed by retrying. Returns the folders that may still contain PII but that
    this run did not write and therefore will not delete: inherited data and superseded loads from earlier runs.
    The erasure is only complete once those are deleted.
    """
    bronze, fact, versions = map(warehouse.read, (BRONZE, FACT, DIM_CUSTOMER))
    recent_lines = bronze.where(
        F.coalesce("invoice_date", "ingestion_time") >= timestamp_literal(active_since)
    )
    recent_keys = (
        fact.where(F.col(INVOICE_DAY) >= active_since).select("customer_key").distinct()
    )
    activity_dfs = [recent_lines, versions.join(recent_keys, "customer_key", "semi")]
    active_ids = materialize(
        union_all(df.select("customer_id") for df in activity_dfs).distinct()
    )
    inactive_keys = materialize(
        lookup_join(versions, active_ids, ["customer_id"], "anti").select(
            "customer_key"
        )
    )

    anonymized = {
        BRONZE: _nullify_values(bronze, active_ids, listed=False),
        FACT: _nullify_values(fact, inactive_keys, listed=True),
    }
    warehouse.store_all(anonymized)
    warehouse.store(
        DIM_CUSTOMER, lookup_join(versions, active_ids, ["customer_id"], "semi")
    )
    warehouse.store(
        RFM_ANALYSIS,
        customer_segments(
            warehouse, *map(warehouse.read, (FACT, DIM_CUSTOMER, DIM_DATE))
        ),
    )
    warehouse.publish(*PII_TABLES)
    tables = [warehouse.table(spec) for spec in PII_TABLES]
    return [
        folder
        for table in tables
        for folder in (*table.expire(), table.inherited)
        if folder
    ]


def count_rows_per_customer(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows per customer. The result always includes a row for the null ``customer_id``."""
    bronze, fact, versions = map(warehouse.read, (BRONZE, FACT, DIM_CUSTOMER))
    per_key = fact.groupBy("customer_key").agg(
        F.count("*").alias("fact_rows"), F.sum("revenue").alias("revenue")
    )
    partial_counts = [
        bronze.select("customer_id", F.lit(1).alias("bronze_lines")),
        versions.select("customer_id", F.lit(1).alias("versions")),
        per_key.join(
            versions.select("customer_key", "customer_id"), "customer_key", "left"
        ),
        warehouse.spark.range(1).select(
            F.lit(None).cast("bigint").alias("customer_id")
        ),
    ]
    counts = [
        total(name).alias(name) for name in ("bronze_lines", "versions", "fact_rows")
    ]
    return (
        union_all(partial_counts)
        .groupBy("customer_id")
        .agg(*counts, to_cents(total("revenue")).alias("fact_revenue"))
    )


def _nullify_values(df: DataFrame, lookup_df: DataFrame, listed: bool) -> DataFrame:
    """Null out values in ``df`` that match the single-column ``lookup_df``, or that don't if ``listed`` is false."""
    [column] = lookup_df.columns
    flagged = lookup_join(df, lookup_df.withColumn("_listed", F.lit(True)), [column])
    return flagged.withColumn(
        column, F.when(F.isnotnull("_listed") != listed, F.col(column))
    ).drop("_listed")
