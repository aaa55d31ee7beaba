"""Reports on stored and published warehouse tables for inspection after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents
from tillhouse.operators.joins import union_all
from tillhouse.plans import tables
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.maintenance import with_fact_rows
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.serving import describe

_REVENUE_COLUMN = {
    tables.FACT: "revenue",
    tables.REVENUE_MONTHLY: "total_revenue",
    tables.TOP_PRODUCTS: "total_revenue",
    tables.REVENUE_COUNTRY: "total_revenue",
    tables.RFM_ANALYSIS: "monetary",
}


def read_mart_rows(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Union the four stored marts, selecting the ``mart`` name, ``columns``, and revenue as ``amount``."""

    def read_mart(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).withColumns(
            {"mart": F.lit(spec.name), "amount": F.col(_REVENUE_COLUMN[spec])}
        )

    return union_all(map(read_mart, tables.GOLD)).select("mart", *columns, "amount")


def read_dimension_versions(warehouse: Warehouse) -> DataFrame:
    """Return all SCD2 versions of the four dimensions, with the number of fact rows referencing each."""
    fact = warehouse.read(tables.FACT)

    def read_versions(dimension: Dimension) -> DataFrame:
        return with_fact_rows(
            warehouse.read(dimension.table), fact, dimension.shape.key
        ).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.shape.key).alias("surrogate_key"),
            F.col(dimension.shape.member).cast("string").alias("member"),
            "is_current",
            "start_date",
            "end_date",
            "fact_rows",
        )

    return union_all(map(read_versions, DIMENSIONS))


def get_published_table_stats(warehouse: Warehouse) -> DataFrame:
    """Snapshot each published table's row count and, where applicable, current version count, max key and revenue."""

    def compute_stats(spec: TableSpec) -> DataFrame:
        agg_exprs = [
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
        ]
        if "is_current" in spec.columns:
            agg_exprs.append(F.count_if("is_current").alias("current_rows"))
        if spec in tables.SILVER:
            agg_exprs.append(F.max(spec.columns[0]).alias("max_key"))
        if spec in _REVENUE_COLUMN:
            agg_exprs.append(
                to_cents(F.sum(_REVENUE_COLUMN[spec])).alias("total_revenue")
            )
        return warehouse.spark.table(warehouse.served_name(spec)).agg(*agg_exprs)

    stats = union_all(map(compute_stats, tables.LOAD_ORDER))
    return materialize(
        stats.select(
            "table_name", "row_count", "current_rows", "max_key", "total_revenue"
        )
    )


def get_published_table_layouts(warehouse: Warehouse) -> DataFrame:
    """Snapshot the row count, columns, partitioning, clustering and labels of each published star schema table."""

    def describe_layout(spec: TableSpec) -> DataFrame:
        table_name = warehouse.served_name(spec)
        metadata = describe(warehouse.spark, table_name)
        properties = {
            "column_names": ",".join(metadata.columns),
            "partitioned_by": ",".join(metadata.partitioned_by) or None,
            "clustered_by": ",".join(metadata.clustered_by) or None,
            **{
                label: metadata.labels[label]
                for label in ("layer", "table_type", "entity")
            },
        }
        return warehouse.spark.table(table_name).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *[
                F.lit(value).cast("string").alias(column)
                for column, value in properties.items()
            ],
        )

    return materialize(
        union_all(run_concurrently(warehouse.spark, describe_layout, tables.SILVER))
    )
