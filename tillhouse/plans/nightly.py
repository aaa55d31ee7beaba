"""Incremental nightly load: ingest only newly landed files and retain existing sales."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import history
from tillhouse.operators.ranking import get_next_keys
from tillhouse.plans.bronze import with_audit_columns
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, read_history
from tillhouse.plans.gold import write_marts
from tillhouse.plans.incremental import append_sales
from tillhouse.plans.silver import for_each_dimension, read_star
from tillhouse.plans.tables import BRONZE, FACT, LOAD_ORDER
from tillhouse.plans.warehouse import Warehouse, load_tag
from tillhouse.session import materialize
from tillhouse.sources import files
from tillhouse.sources.invoice_csv import read_files
from tillhouse.sources.schemas import TableSpec

LOADED_FILES = TableSpec("loaded_files", "uri string, ingestion_time timestamp")


def refresh_incrementally(
    warehouse: Warehouse, landing_dir: str, load_time: datetime
) -> None:
    """Ingest the CSV files under ``landing_dir`` that have not been loaded yet, and publish all ten tables.

    Each run first records its files in a manifest. If it then fails, the next run resumes that load with the
    original load time before listing new files. The marts use all dimension versions because existing fact rows
    keep their surrogate keys.
    """
    manifest = warehouse.table(LOADED_FILES)
    tag = load_tag(load_time)
    last_tag = warehouse.last_load(LOADED_FILES)
    warehouse.refuse_earlier_than_stored(load_time, LOADED_FILES)
    if last_tag > warehouse.last_load(FACT):
        _load_claimed_files(warehouse, landing_dir, datetime.fromisoformat(last_tag))

    landed = files.list_data_files(warehouse.spark, [landing_dir]).select(
        F.col("_metadata.file_path").alias("uri")
    )
    new_files = materialize(landed.join(manifest.read_or_empty(), "uri", "anti"))
    if last_tag < tag and not (last_tag and new_files.isEmpty()):
        manifest.append(
            new_files.withColumn("ingestion_time", timestamp_literal(load_time)), tag
        )
        manifest.merge_appends()
        _load_claimed_files(warehouse, landing_dir, load_time)
    write_marts(warehouse, read_star(warehouse).across_versions())
    warehouse.publish(*LOAD_ORDER)


def _load_claimed_files(
    warehouse: Warehouse, landing_dir: str, load_time: datetime
) -> None:
    """Load the files recorded for ``load_time`` into bronze and silver, skipping tables that are already loaded."""
    bronze = warehouse.table(BRONZE)
    is_current_load = F.col("ingestion_time") == timestamp_literal(load_time)
    uris = [
        row.uri for row in warehouse.read(LOADED_FILES).where(is_current_load).collect()
    ]
    lines = read_files(
        warehouse.spark, landing_dir, warehouse.settings.csv_options, only=uris
    )
    bronze.append(
        with_audit_columns(lines, timestamp_literal(load_time)), load_tag(load_time)
    )

    lines = bronze.read_recent().where(is_current_load)
    foreign_keys = [dimension.shape.key for dimension in DIMENSIONS]
    next_keys = get_next_keys(
        warehouse.table(FACT).read_or_empty(), "transaction_key", foreign_keys
    )
    _upsert_changed_members(warehouse, lines, load_time, next_keys)
    append_sales(warehouse, lines, load_time, next_keys["transaction_key"])


def _upsert_changed_members(
    warehouse: Warehouse,
    lines: DataFrame,
    load_time: datetime,
    next_keys: Mapping[str, int],
) -> None:
    """Upsert new and changed members without reusing any key in the fact table, including orphaned keys."""

    def upsert_dimension(dimension: Dimension, source: DataFrame) -> None:
        table = warehouse.table(dimension.table)
        scd_columns = dimension.shape
        tag = load_tag(load_time)
        if not table.has_load(tag):
            existing = read_history(warehouse, dimension)
            changed = history.find_new_or_changed_members(
                dimension.members(source), existing, scd_columns
            )
            table.replace(
                history.upsert_history(
                    existing,
                    changed,
                    scd_columns,
                    load_time,
                    lowest_key=next_keys[scd_columns.key],
                ),
                tag,
            )

    for_each_dimension(lines, upsert_dimension)
