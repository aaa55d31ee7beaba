"""Nightly refresh: load invoice files into bronze, the star schema and the marts, and publish all tables."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.gold import load_gold
from tillhouse.plans.settings import Settings
from tillhouse.plans.silver import load_silver
from tillhouse.plans.tables import BRONZE
from tillhouse.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    input_path: str,
    warehouse_path: str,
    load_time: datetime,
    settings: Settings | None = None,
) -> Warehouse:
    """Load the CSV files at ``input_path`` into the warehouse and publish its ten tables.

    Dimension history accumulates across loads; bronze, the fact table and the marts are overwritten. ``load_time``
    identifies the load: after a failure, retry with the same value to skip the tables already written.
    A failed write fails the run but never leaves a table partially written.
    """
    if not (input_path or "").strip():
        raise ValueError("The input path is empty.")
    warehouse = Warehouse(spark, warehouse_path, settings or Settings())
    warehouse.refuse_earlier_than_stored(load_time)

    log.info(
        "Loading %s into %s as of %s", input_path, warehouse_path, load_time.isoformat()
    )
    load_bronze(warehouse, input_path, load_time)
    load_silver(warehouse, warehouse.read(BRONZE), load_time)
    load_gold(warehouse)
    return warehouse
