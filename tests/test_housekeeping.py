"""Tests for compaction, erasure and migration, including file-level effects and recovery from partial failures."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    line,
    make_lines_df,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.plans import compaction, jobs, migration, retention, tables
from tillhouse.plans.bronze import with_audit_columns
from tillhouse.plans.gold import load_gold
from tillhouse.plans.settings import Settings
from tillhouse.plans.silver import load_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.sources.stored import StoredTable
from tillhouse.specifications import get_specification


def make_bronze_df(rows):
    return with_audit_columns(make_lines_df(rows), F.col("ingestion_time"))


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(
    spark, awkward_data
):
    daily_stats_df = jobs.bronze_compaction(spark, awkward_data)
    assert_same_rows(
        daily_stats_df.drop("files_before", "files_after"),
        query_duckdb(awkward_data, get_specification("bronze_days")),
    )
    assert daily_stats_df.where("files_before < loads OR files_after <> 1").isEmpty()


def test_compaction_rewrites_only_small_file_partitions_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    bronze = warehouse.table(tables.BRONZE)
    rows = [line("0", invoice_date="2020-01-01"), *map(line, "1234")]
    for row in rows:
        bronze.append(make_bronze_df([row]))
    files_before = list_data_files(bronze.path)
    target_bytes = 2 * max(path.stat().st_size for path in files_before)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Warehouse, "publish", Mock(side_effect=OSError("power cut")))
        compaction.compact_table(warehouse, tables.BRONZE, target_bytes)
    assert files_before < list_data_files(bronze.path)
    assert_same_rows(bronze.read(), make_bronze_df(rows))

    assert compaction.compact_table(warehouse, tables.BRONZE, target_bytes) == []
    assert_same_rows(
        spark.table(warehouse.served_name(tables.BRONZE)), make_bronze_df(rows)
    )
    assert [
        path.parent.name for path in files_before & list_data_files(bronze.path)
    ] == ["invoice_date_date=2020-01-01"]
    assert len(list_data_files(bronze.path)) <= 3


def test_erasure_preserves_revenue_and_removes_customer_from_all_files(
    warehouse, monkeypatch
):
    before_cutoff = {"invoice_date": "2020-01-31 23:59:59"}
    rows = [
        line("1", customer_id=1),
        line("2", customer_id=2, quantity=5, **before_cutoff),
        line("3", customer_id=3, **before_cutoff),
    ]
    bronze = warehouse.store(
        tables.BRONZE,
        make_bronze_df([*rows, line("C4", customer_id=3, invoice_date=None)]),
    )
    load_silver(warehouse, bronze, at("2020-03-02"))
    load_gold(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            retention, "customer_segments", Mock(side_effect=OSError("power cut"))
        )
        retention.erase_inactive_customers(warehouse, date(2020, 2, 1))

    assert retention.erase_inactive_customers(warehouse, date(2020, 2, 1)) == []
    assert collect_sorted_rows(retention.count_rows_per_customer(warehouse)) == [
        (None, 1, 0, 1, 5),
        (1, 1, 1, 1, 1),
        (3, 2, 1, 1, 1),
    ]
    for path in list_data_files(warehouse.root):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert 2 not in columns.get("customer_id", []) + columns.get("customer_key", [])


def test_migrated_warehouse_is_republished_without_rewriting_files(
    spark, awkward_data, tmp_path
):
    settings = Settings(storage_format="orc", databases={"silver": "moved"})
    source_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(awkward_data)
    }
    migration.migrate(
        existing_warehouse(spark, awkward_data),
        Warehouse(spark, str(tmp_path), settings),
    )
    migrated_files = set(tmp_path.rglob("*.orc"))
    reopened_warehouse = Warehouse(
        spark,
        str(tmp_path),
        Settings(storage_format="orc", databases={"silver": "later"}),
    )
    reopened_warehouse.publish(*tables.SILVER)
    assert_same_rows(
        spark.table("later.fact_transaction"),
        query_duckdb(awkward_data, "FROM prior_fact"),
    )
    assert_same_rows(
        spark.table("later.dim_product"),
        query_duckdb(awkward_data, "FROM prior_dim_product"),
    )
    assert set(tmp_path.rglob("*.orc")) == migrated_files and not list_data_files(
        tmp_path
    )
    assert {
        path: path.stat().st_mtime_ns for path in list_data_files(awkward_data)
    } == source_mtimes


def test_migration_does_not_publish_mismatched_copy(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_replace = StoredTable.replace
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda table, df, tag: original_replace(table, df.replace("", None), tag),
    )
    target_warehouse = Warehouse(
        spark, str(tmp_path), Settings(databases={"silver": "faulty"})
    )
    with pytest.raises(migration.CopyMismatchError):
        migration.migrate(existing_warehouse(spark, awkward_data), target_warehouse)
    assert not spark.catalog.databaseExists("faulty")
