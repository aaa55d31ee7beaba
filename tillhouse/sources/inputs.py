"""Input tables for the built-in jobs, stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas

INPUT_SCHEMAS = {
    "invoice_lines": schemas.DELIVERED_LINE,
    "invoice_csv": schemas.ARCHIVED_LINE,
    "prior_fact": schemas.TRANSACTION,
    "prior_dim_customer": schemas.CUSTOMER_VERSION,
    "prior_dim_product": schemas.PRODUCT_VERSION,
    "prior_dim_country": schemas.COUNTRY_VERSION,
    "prior_dim_date": schemas.DATE_VERSION,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed invoice lines from all deliveries."""
    return read_input(spark, data_dir, "invoice_lines")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw CSV lines."""
    return read_input(spark, data_dir, "invoice_csv")
