"""Bronze layer: all invoice lines from the raw files, typed and tagged with ingestion time and source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, utc_day
from tillhouse.plans.tables import BRONZE, INVOICE_DAY
from tillhouse.plans.warehouse import Warehouse, load_tag
from tillhouse.sources.invoice_csv import read_files


def with_audit_columns(
    lines: DataFrame, ingestion_time: Column, source_system: str = "csv"
) -> DataFrame:
    """Add the ingestion time and source system audit columns, and the invoice day partition column."""
    return lines.withColumns(
        {
            "ingestion_time": ingestion_time,
            "source_system": F.lit(source_system),
            INVOICE_DAY: utc_day("invoice_date"),
        }
    )


def load_bronze(warehouse: Warehouse, input_path: str, load_time: datetime) -> None:
    """Overwrite bronze from ``input_path`` unless this load is already committed, then publish the table."""
    bronze = warehouse.table(BRONZE)
    tag = load_tag(load_time)
    if not bronze.has_load(tag):
        lines = read_files(warehouse.spark, input_path, warehouse.settings.csv_options)
        bronze.replace(with_audit_columns(lines, timestamp_literal(load_time)), tag)
    warehouse.publish(BRONZE)
