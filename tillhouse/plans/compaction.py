"""Compact the small files created by appends to a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize
from tillhouse.sources import files
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.stored import StoredTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_table(
    warehouse: Warehouse, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions that exceed their target file count, publish the table, and expire the old files.

    Files are swapped atomically, so an interruption cannot lose or duplicate rows. Returns the superseded
    directories written by earlier runs, which are left for their owner to delete.
    """
    table = warehouse.table(spec)
    if not table.exists():
        return []
    target_files = F.ceil(F.col("bytes") / target_bytes)
    n_files = dict(
        get_partition_sizes(table)
        .where(F.col("files") > target_files)
        .select("partition", target_files)
        .collect()
    )
    if n_files:
        table.rewrite_partitions(n_files)
    warehouse.publish(spec)
    return table.expire()


def get_partition_sizes(table: StoredTable) -> DataFrame:
    """Return a snapshot of the ``files`` and ``bytes`` in each ``partition``, with the typed partition value."""
    partition = F.regexp_extract("path", "=([^/=]*)/[^/]+$", 1).alias("partition")
    data_files = files.list_data_files(table.spark, table.partition_folders())
    sizes = data_files.groupBy(partition).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    partition_field = table.spec.schema[table.spec.partition_by]
    return materialize(
        sizes.withColumn(
            partition_field.name, F.col("partition").try_cast(partition_field.dataType)
        )
    )
