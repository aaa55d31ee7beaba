"""Streaming warehouse loads for the bronze table, the fact table and the SCD Type 2 product dimension."""

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.lines import all_not_null, sales
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators import history
from tillhouse.operators.joins import lookup_join_all
from tillhouse.plans.bronze import with_audit_columns
from tillhouse.plans.dimensions import (
    COUNTRY,
    CUSTOMER,
    PRODUCT,
    get_attributes_per_delivery,
)
from tillhouse.plans.tables import BRONZE, INVOICE_DAY
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.streaming.sinks import (
    append_batch,
    start_append_stream,
    batch_tag,
    for_each_batch,
    overwrite_batch,
)

LIVE_BRONZE = replace(
    BRONZE, name="live_bronze", ddl=f"{BRONZE.ddl}, file_name string", labels={}
)
# Sorted rather than partitioned by day, since each batch's late lines would add a small file to every day partition.
# ``resolution`` identifies the step that resolved a row's dimension keys, and is null while the row is unresolved.
LIVE_FACT = TableSpec(
    "live_fact",
    "invoice string, stock_code string, customer_id bigint, country string, "
    "customer_key bigint, product_key bigint, country_key bigint, "
    f"quantity int, price decimal(18,4), revenue decimal(18,4), {INVOICE_DAY} date, unresolved boolean, "
    "resolution string",
    partition_by="resolution",
    sort_by=(INVOICE_DAY,),
)

_COLUMN_TO_DIMENSION = {
    "customer_id": CUSTOMER,
    "stock_code": PRODUCT,
    "country": COUNTRY,
}


def ingest_files(warehouse: Warehouse, file_lines: DataFrame) -> StreamingQuery:
    """Append the lines of incoming CSV files to ``LIVE_BRONZE``, using the batch timestamp for the audit columns."""
    return start_append_stream(
        with_audit_columns(file_lines, F.current_timestamp()),
        warehouse.table(LIVE_BRONZE),
    )


def append_facts(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Append sale lines to ``LIVE_FACT`` with the dimension keys that are current when the stream starts.

    A line whose customer, product or country has no current version is kept and flagged as ``unresolved``.
    """
    table = warehouse.table(LIVE_FACT)
    key_lookups = _get_current_key_lookups(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            table, _with_dimension_keys(batch_df, key_lookups, "arrival"), batch_id
        )

    measures = ["quantity", "price", F.col("revenue").cast(AMOUNT_TYPE)]
    sales_df = sales(lines).select(
        "invoice", *key_lookups, *measures, F.col("day").alias(INVOICE_DAY)
    )
    return for_each_batch(sales_df, table, write_batch)


def resolve_facts(warehouse: Warehouse) -> None:
    """Retry the key lookup for ``unresolved`` rows in ``LIVE_FACT`` after new dimension members are loaded.

    Run this while the stream is stopped. Only the partition of unresolved rows is read and rewritten.
    """
    table = warehouse.table(LIVE_FACT)
    unresolved_df = (
        table.read()
        .where(F.isnull("resolution"))
        .drop(*[d.shape.key for d in _COLUMN_TO_DIMENSION.values()])
    )
    table.replace_partitions(
        _with_dimension_keys(
            unresolved_df, _get_current_key_lookups(warehouse), uuid.uuid4().hex
        ),
        cleared=[None],
    )


def version_products(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Add an SCD Type 2 product version whenever a delivery changes a description.

    Deliveries must arrive complete and in order. A batch with no description changes writes nothing.
    """
    table = warehouse.table(PRODUCT.table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_tag(batch_id)):
            return
        existing_df = table.read_or_empty()
        updates_df = materialize(
            get_attributes_per_delivery(batch_df, "stock_code", "description")
        )
        if not (
            table.exists()
            and history.find_new_or_changed_members(
                updates_df, existing_df, PRODUCT.shape
            ).isEmpty()
        ):
            overwrite_batch(
                table,
                history.backfill_history(existing_df, updates_df, PRODUCT.shape),
                batch_id,
            )

    return for_each_batch(
        lines.select("stock_code", "description", "invoice_date", "ingestion_time"),
        table,
        write_batch,
    )


def _get_current_key_lookups(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a lookup of current surrogate keys for each natural key column."""

    def load_lookup(column: str) -> tuple[str, DataFrame]:
        dimension = _COLUMN_TO_DIMENSION[column]
        keys_df = history.get_current_keys(
            warehouse.read(dimension.table), dimension.shape
        )
        return column, materialize(
            keys_df.withColumnRenamed(dimension.shape.member, column)
        )

    return dict(run_concurrently(warehouse.spark, load_lookup, _COLUMN_TO_DIMENSION))


def _with_dimension_keys(
    sales_df: DataFrame, key_lookups: Mapping[str, DataFrame], resolution: str
) -> DataFrame:
    missing_key_flags = [
        all_not_null(column) & F.isnull(dimension.shape.key)
        for column, dimension in _COLUMN_TO_DIMENSION.items()
    ]
    joined_df = lookup_join_all(sales_df, key_lookups).withColumn(
        "unresolved", F.greatest(*missing_key_flags)
    )
    return joined_df.withColumn("resolution", F.when(~F.col("unresolved"), resolution))
