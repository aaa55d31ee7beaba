"""Migration of the star schema to another location and storage format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on, union_all
from tillhouse.plans.tables import FACT, INVOICE_DAY, SILVER
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.serving import describe, storage_format


class CopyMismatchError(RuntimeError):
    """Raised when a copied table differs from its source."""


def migrate(source: Warehouse, target: Warehouse) -> DataFrame:
    """Copy the five silver tables and validate every row before publishing. The source is not modified.

    Storage formats come from each warehouse's settings. Returns ``differing_rows`` per table and day, all 0.
    """

    def copy_and_compare(spec: TableSpec) -> DataFrame:
        source_df = source.read(spec)
        target.table(spec).replace(source_df, source.last_load(spec))
        return _count_differences(spec, source_df, target.read(spec))

    differences = materialize(
        union_all(run_concurrently(source.spark, copy_and_compare, SILVER))
    )
    mismatches = differences.where(F.col("differing_rows") > 0).take(3)
    if mismatches:
        raise CopyMismatchError(
            f"The copy is not served, because it differs: {mismatches}."
        )
    target.publish(*SILVER)
    return differences


def describe_published_copy(target: Warehouse, differences: DataFrame) -> DataFrame:
    """Return the layout, statistics and ``differences`` of each published dimension and daily fact partition."""

    def compute_table_stats(spec: TableSpec) -> DataFrame:
        name = target.served_name(spec)
        key_col = spec.columns[0]
        metadata = describe(target.spark, name)
        df = target.spark.table(name)
        properties = {
            "table_name": spec.name,
            "storage_format": storage_format(target.spark, name),
            "partitioned_by": ",".join(metadata.partitioned_by) or None,
            "clustered_by": ",".join(metadata.clustered_by) or None,
            "entity": metadata.labels["entity"],
        }
        return df.groupBy(*metadata.partitioned_by).agg(
            *[
                F.lit(value).cast("string").alias(column)
                for column, value in properties.items()
            ],
            F.count("*").alias("row_count"),
            F.min(key_col).alias("min_key"),
            F.max(key_col).alias("max_key"),
            (F.sum("revenue") if spec == FACT else F.lit(None))
            .cast("decimal(28,4)")
            .alias("total_revenue"),
        )

    join_keys = ["table_name", INVOICE_DAY]
    stats = materialize(
        union_all(run_concurrently(target.spark, compute_table_stats, SILVER))
    )
    reordered = stats.select(*join_keys, *stats.drop(*join_keys).columns)
    return join_on(reordered, differences, join_keys, "left", match_nulls=True).fillna(
        {"differing_rows": 0}
    )


def _count_differences(
    spec: TableSpec, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    combined = source_df.withColumn("_side", F.lit(1)).unionByName(
        target_df.withColumn("_side", F.lit(-1))
    )
    row_diffs = combined.groupBy(spec.columns).agg(
        F.abs(F.sum("_side")).alias("_surplus")
    )
    partition_date = (
        F.col(INVOICE_DAY) if spec.partition_by else F.lit(None).cast("date")
    )
    by_partition = row_diffs.groupBy(
        F.lit(spec.name).alias("table_name"), partition_date.alias(INVOICE_DAY)
    )
    return by_partition.agg(F.sum("_surplus").alias("differing_rows"))
