"""Publish stored tables and their labels to the serving layer for dashboards and analysts."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import SparkSession

from tillhouse.sources import files
from tillhouse.sources.stored import NULL_PARTITION, StoredTable

# Spark reserves some property names, such as table_type and owner, so labels get a prefix.
_LABEL_PREFIX = "label."
_CLUSTERING = "layout.clustered_by"


class Publisher(Protocol):
    """Interface for publishing tables to a serving layer."""

    def publish(
        self, table: StoredTable, database: str, name: str, labels: Mapping[str, str]
    ) -> None:
        """Create or replace ``database.name`` with the table's current data."""


class CatalogPublisher:
    """Publishes tables as external tables in the session catalog.

    Stored files already have the serving layout, so they are registered in place. The catalog allows one location
    per partition, so only partitions that span multiple loads are rewritten. The new entry is built under a
    staging name first, and any failure leaves the published table unchanged.
    """

    def publish(
        self, table: StoredTable, database: str, name: str, labels: Mapping[str, str]
    ) -> None:
        """Create or replace ``database.name`` with the table's current data."""
        spark, spec = table.spark, table.spec
        target_table = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        if (
            spark.catalog.tableExists(target_table)
            and spark.catalog.getTable(target_table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{target_table} is not an external table; replacing it would delete what it holds."
            )

        properties = {_LABEL_PREFIX + label: value for label, value in labels.items()}
        properties[_CLUSTERING] = ",".join(spec.cluster_by)
        properties_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        )
        partition_paths = table.gather_partitions() if spec.partition_by else {}
        use_single_load = not partition_paths or table.is_consolidated()
        location = files.qualify_path(
            spark, table.consolidate() if use_single_load else table.path
        )
        staging_table = f"{_quote_identifier(database)}.pending_{uuid.uuid4().hex}"

        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        spark.sql(
            f"CREATE TABLE {staging_table} ({spec.ddl}) USING {_quote_identifier(table.storage_format)} {partition_clause} "
            f"LOCATION {_quote_literal(location)} TBLPROPERTIES ({properties_sql})"
        )
        try:
            if not use_single_load:
                _add_partitions(
                    spark, staging_table, spec.partition_by, partition_paths
                )
            elif spec.partition_by:
                spark.catalog.recoverPartitions(staging_table)
            _swap_table(spark, staging_table, target_table)
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            raise


@dataclass(frozen=True)
class ConnectorPublisher:
    """Publishes tables to an external system by overwriting them through a Spark data source.

    The ``*_option`` fields name connector options. ``table_option`` is set to ``database.name``. If given,
    ``labels_option`` is set to the labels as comma-separated ``key:value`` pairs, ``partition_option`` to the
    partition column, and ``cluster_option`` to the comma-separated clustering columns.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "table"
    labels_option: str | None = None
    partition_option: str | None = None
    cluster_option: str | None = None

    def publish(
        self, table: StoredTable, database: str, name: str, labels: Mapping[str, str]
    ) -> None:
        """Create or replace ``database.name`` with the table's current data."""
        table_options = {
            self.table_option: f"{database}.{name}",
            self.labels_option: ",".join(map(":".join, labels.items())),
            self.partition_option: table.spec.partition_by,
            self.cluster_option: ",".join(table.spec.cluster_by),
        }
        options = {
            **self.options,
            **{
                option: value
                for option, value in table_options.items()
                if option and value
            },
        }
        table.read().write.save(format=self.format, mode="overwrite", **options)


class PublishedTable(NamedTuple):
    """Catalog metadata for a published table."""

    columns: list[str]
    partitioned_by: list[str]
    clustered_by: list[str]
    labels: dict[str, str]


def describe(spark: SparkSession, table_name: str) -> PublishedTable:
    """Read a published table's columns, layout and labels from the catalog."""
    columns = spark.catalog.listColumns(table_name)
    properties = dict(
        spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": table_name}
        ).collect()
    )
    return PublishedTable(
        columns=[column.name for column in columns],
        partitioned_by=[column.name for column in columns if column.isPartition],
        clustered_by=[
            column for column in properties.get(_CLUSTERING, "").split(",") if column
        ],
        labels={
            key.removeprefix(_LABEL_PREFIX): value
            for key, value in properties.items()
            if key.startswith(_LABEL_PREFIX)
        },
    )


def storage_format(spark: SparkSession, table_name: str) -> str:
    """Return a published table's storage format (provider) from the catalog."""
    details = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return next(row.data_type for row in details if row.col_name == "Provider")


def _add_partitions(
    spark: SparkSession,
    table_name: str,
    partition_col: str,
    partition_paths: Mapping[str, str],
) -> None:
    partition_clauses = (
        f"PARTITION ({partition_col} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}) "
        f"LOCATION {_quote_literal(files.qualify_path(spark, path))}"
        for value, path in partition_paths.items()
    )
    spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")


def _swap_table(spark: SparkSession, staging_table: str, target_table: str) -> None:
    """Rename ``staging_table`` to ``target_table``, backing up any existing target and restoring it on failure."""
    if not spark.catalog.tableExists(target_table):
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
        return
    backup_table = f"{staging_table}_former"
    spark.sql(f"ALTER TABLE {target_table} RENAME TO {backup_table}")
    try:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
    except Exception:
        spark.sql(f"ALTER TABLE {backup_table} RENAME TO {target_table}")
        raise
    spark.sql(f"DROP TABLE {backup_table}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
