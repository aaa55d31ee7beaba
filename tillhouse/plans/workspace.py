"""Warehouse setup for the built-in jobs. Each run gets a new warehouse in the cluster's shared folder."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tillhouse.plans import tables
from tillhouse.plans.settings import Settings
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import new_work_folder
from tillhouse.sources.inputs import input_path

# Input tables containing the star schema from previous loads.
_PRIOR_TABLES = {
    tables.DIM_CUSTOMER: "prior_dim_customer",
    tables.DIM_PRODUCT: "prior_dim_product",
    tables.DIM_COUNTRY: "prior_dim_country",
    tables.DIM_DATE: "prior_dim_date",
    tables.FACT: "prior_fact",
}


def create_empty_warehouse(
    spark: SparkSession, settings: Settings | None = None
) -> Warehouse:
    """Create a warehouse with no tables."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"), settings or Settings())


def existing_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> Warehouse:
    """Create a warehouse seeded with the star schema in ``data_dir``, which is read in place and never modified."""
    inherited = {
        spec.name: input_path(data_dir, name) for spec, name in _PRIOR_TABLES.items()
    }
    return Warehouse(
        spark,
        new_work_folder(spark, "warehouse"),
        replace(settings or Settings(), inherited=inherited),
    )
