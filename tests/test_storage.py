"""Tests for table storage, file layout and publishing."""

import os
import re
import shutil
from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, make_df, get_query_plan, collect_sorted_rows
from tillhouse.operators.pruning import build_date_filter
from tillhouse.session import configured
from tillhouse.sources import files
from tillhouse.sources.schemas import SchemaMismatchError, TableSpec
from tillhouse.sources.serving import (
    CatalogPublisher,
    ConnectorPublisher,
    PublishedTable,
    describe,
)
from tillhouse.sources.stored import StoredTable, UnreadableTableError
from tillhouse.streaming.sinks import append_batch

SPEC = TableSpec(
    "things", "id bigint, day date", partition_by="day", cluster_by=("id",)
)
MONDAY = date(2021, 2, 1)
TUESDAY = date(2021, 2, 2)


def things(*rows):
    return make_df(SPEC.ddl, rows)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "some things"), SPEC)
    stored_table.replace(things((1, MONDAY), (2, TUESDAY), (3, None)))
    return stored_table


def test_replace_can_read_from_same_table_and_drops_old_partitions(table):
    table.replace(table.read().where("id <> 1").withColumn("id", F.col("id") * 10))
    assert collect_sorted_rows(table.read()) == [(20, TUESDAY), (30, None)]
    assert [Path(folder).name for folder in table.superseded()] == ["load=000001-full"]


def test_existing_reader_keeps_snapshot_after_replace(table):
    snapshot_df = table.read()
    table.replace(things())
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_failed_write_leaves_table_intact_and_can_be_retried(table):
    failing_df = table.read().withColumn(
        "id", F.when(F.col("id") == 2, F.raise_error(F.lit("disk full"))).otherwise(0)
    )
    with pytest.raises(Exception, match="disk full"):
        StoredTable(
            table.spark, table.path, replace(SPEC, partition_by=None, cluster_by=())
        ).replace(failing_df, "second")
    assert (table.read().count(), list(table.tags())) == (3, [])
    table.replace(things((4, MONDAY)), "second")
    assert (collect_sorted_rows(table.read()), list(table.tags())) == (
        [(4, MONDAY)],
        ["second"],
    )


def test_append_preserves_existing_files_and_is_idempotent_per_tag(table):
    files_before = list_data_files(table.path)
    table.append(things((4, MONDAY)), "late")
    table.consolidate()
    table.append(things((4, MONDAY)), "late")
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (2,), (3,), (4,)]
    assert files_before < list_data_files(table.path)


def test_replace_partitions_leaves_other_partitions_unchanged(table):
    files_before = list_data_files(table.path)
    table.replace_partitions(things((5, TUESDAY), (6, None)))
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (5, TUESDAY), (6, None)]
    assert table.expire() == []
    assert [
        path.parent.name for path in files_before & list_data_files(table.path)
    ] == ["day=2021-02-01"]
    table.replace_partitions(things(), cleared=[MONDAY, None])
    assert collect_sorted_rows(table.read()) == [(5, TUESDAY)]
    # Simulate a job that crashes after a successful write but before recording its file counts.
    for counts_file in Path(table.path).rglob("_FILE_COUNTS"):
        counts_file.unlink()
    assert collect_sorted_rows(StoredTable(table.spark, table.path, SPEC).read()) == [
        (5, TUESDAY)
    ]


@pytest.mark.parametrize("lost", [1, 3])
def test_read_raises_on_missing_data_files(table, lost):
    for path in sorted(list_data_files(table.path))[:lost]:
        path.unlink()
    with pytest.raises(
        UnreadableTableError, match=f"stored as 3 files, but .* has {3 - lost}"
    ):
        table.read()


def test_expire_only_deletes_loads_written_by_current_run(spark, table, tmp_path):
    shutil.copytree(table.path, tmp_path / "earlier")
    existing_table = StoredTable(spark, str(tmp_path / "earlier"), SPEC)
    for row_id in (4, 5):
        existing_table.replace(things((row_id, MONDAY)))
    assert [Path(folder).name for folder in existing_table.expire()] == [
        "load=000001-full"
    ]
    assert sorted(os.listdir(existing_table.path)) == [
        "load=000001-full",
        "load=000003-full",
    ]
    with pytest.raises(PermissionError):
        files.folders_of_run(spark).remove(existing_table.path)


def test_append_batch_compacts_loads_and_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "log"), TableSpec("log", "id bigint"))
    folder_counts = []
    for batch_id in range(66):
        for _ in range(2):
            append_batch(
                table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        folder_counts.append(len(os.listdir(table.path)))
    assert (max(folder_counts), folder_counts[-1]) == (14, 3)
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(66)]


def test_read_recent_returns_latest_non_empty_append(table):
    assert table.read_recent().count() == 3
    table.append(things((4, MONDAY)))
    table.append(things())
    assert collect_sorted_rows(table.read_recent()) == [(4, MONDAY)]
    table.gather_partitions()
    table.expire()
    assert collect_sorted_rows(table.read_recent()) == [(1, MONDAY), (4, MONDAY)]


def test_configured_formats_are_used_and_delta_table_is_not_read_as_parquet(
    spark, tmp_path
):
    things((1, MONDAY)).write.orc(str(tmp_path / "old"))
    table = StoredTable(
        spark,
        str(tmp_path / "new"),
        SPEC,
        str(tmp_path / "old"),
        "json",
        inherited_format="orc",
    )
    assert (
        collect_sorted_rows(spark.read.json(table.consolidate()))
        == collect_sorted_rows(table.read())
        == [(1, MONDAY)]
    )
    (tmp_path / "old/_delta_log").mkdir()
    with pytest.raises(UnreadableTableError, match="is a delta table, not parquet"):
        StoredTable(
            spark, str(tmp_path / "other"), SPEC, inherited=str(tmp_path / "old")
        ).read()


def test_inherited_data_is_read_in_place_and_never_modified(spark, tmp_path):
    inherited_path = tmp_path / "old"
    things((1, MONDAY), (2, TUESDAY)).write.partitionBy("day").parquet(
        str(inherited_path)
    )
    files_before = list_data_files(inherited_path)
    table = StoredTable(
        spark, str(tmp_path / "new"), SPEC, inherited=str(inherited_path)
    )
    table.append(things((3, None)))
    assert (table.read().count(), len(list_data_files(table.path))) == (3, 1)
    table.replace_partitions(things((4, MONDAY)))
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (3, None), (4, MONDAY)]
    assert list_data_files(inherited_path) == files_before
    assert str(inherited_path) not in table.superseded()


def test_inherited_data_with_missing_column_is_rejected(spark, tmp_path):
    things((1, MONDAY)).drop("day").write.parquet(str(tmp_path / "old"))
    with pytest.raises(SchemaMismatchError, match="lacks the columns .'day'."):
        StoredTable(
            spark, str(tmp_path / "new"), SPEC, inherited=str(tmp_path / "old")
        ).read()


def test_date_filter_from_new_rows_prunes_partitions(table):
    pruned_df = table.read().where(
        build_date_filter(
            things((0, TUESDAY), (0, None), (0, date.min), (0, date.max)), "day"
        )
    )
    assert collect_sorted_rows(pruned_df) == [(2, TUESDAY), (3, None)]
    assert re.search("PartitionFilters: .*2021-02-02", get_query_plan(pruned_df))


def test_unrecognised_layout_is_not_treated_as_empty_table(spark, tmp_path):
    things((1, MONDAY)).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(UnreadableTableError, match="is not a load"):
        StoredTable(spark, str(tmp_path / "foreign"), SPEC).read_or_empty()
    with pytest.raises(UnreadableTableError, match="No write"):
        StoredTable(spark, str(tmp_path / "missing"), SPEC).read()


def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(spark, table):
    # Deliberately corrupt one data file.
    min(list_data_files(table.path)).write_bytes(b"this is not Parquet")
    with configured(spark, {"spark.sql.files.ignoreCorruptFiles": True}), pytest.raises(
        Exception, match="FAILED_READ"
    ):
        table.read().collect()


def test_skewed_partition_is_split_into_sorted_non_overlapping_files(
    spark, table, as_if_large
):
    table.replace(
        spark.range(4_000).select(
            (F.hash("id") % 1000).alias("id"), F.lit(MONDAY).alias("day")
        )
    )
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in list_data_files(table.consolidate())
    )
    assert len(ids_per_file) > 4
    assert all(
        a <= b for a, b in pairwise(value for ids in ids_per_file for value in ids)
    )


def test_conform_reorders_columns_and_widens_numeric_types():
    conformed_df = SPEC.conform(make_df("day date, id int", [(MONDAY, 1)]))
    assert (conformed_df.dtypes, collect_sorted_rows(conformed_df)) == (
        [("id", "bigint"), ("day", "date")],
        [(1, MONDAY)],
    )


@pytest.mark.parametrize(
    "ddl", ["id bigint", "id bigint, day date, more int", "id string, day date"]
)
def test_replace_rejects_schema_mismatch(table, ddl):
    with pytest.raises(SchemaMismatchError):
        table.replace(make_df(ddl, []))
    assert table.read().count() == 3


def test_conform_rejects_decimal_scale_reduction():
    with pytest.raises(SchemaMismatchError):
        TableSpec("mart", "amount decimal(18,2)").conform(
            make_df("amount decimal(18,4)", [])
        )


def test_republishing_replaces_rows_and_labels(spark, table):
    CatalogPublisher().publish(table, "shop", "things", {"stale": "yes"})
    table.replace(things((7, None)))
    assert spark.table("shop.things").count() == 3

    labels = {"owner": "Sant'Orrel \\ sales", "table_type": "fact"}
    CatalogPublisher().publish(table, "shop", "things", labels)
    assert collect_sorted_rows(spark.table("shop.things")) == [(7, None)]
    assert describe(spark, "shop.things") == PublishedTable(
        ["id", "day"], ["day"], ["id"], labels
    )
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables("shop")
    ] == ["things"]


def test_failed_publish_preserves_published_table_and_drops_staging_table(
    spark, table, monkeypatch
):
    CatalogPublisher().publish(table, "depot", "things", {})
    table.replace(things())
    monkeypatch.setattr(
        spark.catalog, "recoverPartitions", Mock(side_effect=OSError("catalog down"))
    )
    with pytest.raises(OSError, match="catalog down"):
        CatalogPublisher().publish(table, "depot", "things", {})
    assert spark.table("depot.things").count() == 3
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables("depot")
    ] == ["things"]


def test_failed_rename_preserves_published_table(spark, table, monkeypatch):
    CatalogPublisher().publish(table, "yard", "things", {})
    table.replace(things())
    original_sql = spark.sql

    def fail_on_staging_rename(statement):
        if re.match(r"ALTER TABLE \S+pending_[0-9a-f]+ RENAME", statement):
            raise OSError("catalog down")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(OSError, match="catalog down"):
        CatalogPublisher().publish(table, "yard", "things", {})
    assert spark.table("yard.things").count() == 3
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables("yard")
    ] == ["things"]


def test_publish_after_append_rewrites_only_affected_partitions(spark, table):
    table.append(things((4, None), (5, date(2021, 2, 3))))
    files_before = list_data_files(table.path)
    for _ in range(2):
        CatalogPublisher().publish(table, "store", "things", {})
    assert {
        path.parent.name for path in list_data_files(table.path) - files_before
    } == {"day=__HIVE_DEFAULT_PARTITION__"}
    table.expire()
    assert collect_sorted_rows(spark.table("store.things")) == collect_sorted_rows(
        table.read()
    )
    assert collect_sorted_rows(spark.table("store.things").where("day IS NULL")) == [
        (3, None),
        (4, None),
    ]


def test_connector_receives_partitioning_and_clustering_options():
    mock_table = Mock()
    mock_table.spec = SPEC
    ConnectorPublisher(
        "outside", partition_option="by", cluster_option="order"
    ).publish(mock_table, "shop", "things", {})
    expected_options = {
        "format": "outside",
        "mode": "overwrite",
        "table": "shop.things",
        "by": "day",
        "order": "id",
    }
    mock_table.read().write.save.assert_called_once_with(**expected_options)


def test_publish_resolves_relative_table_path(spark, table):
    CatalogPublisher().publish(
        StoredTable(spark, os.path.relpath(table.path), SPEC), "default", "nearby", {}
    )
    assert spark.table("nearby").count() == 3


def test_publish_refuses_to_overwrite_managed_table(spark, table):
    things((1, MONDAY)).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        CatalogPublisher().publish(table, "default", "precious", {})
    assert spark.table("precious").count() == 1


def test_connector_receives_table_name_options_and_labels(table, tmp_path):
    # Use the CSV writer as a fake connector. Passing the labels as nullValue makes them visible in the output.
    connector = ConnectorPublisher(
        "csv", {"sep": ";"}, table_option="path", labels_option="nullValue"
    )
    for _ in range(2):
        connector.publish(
            table, str(tmp_path / "shop"), "things", {"layer": "gold", "grain": "day"}
        )
    written_rows = sorted(
        row
        for path in (tmp_path / "shop.things").glob("*.csv")
        for row in path.read_text().split()
    )
    assert written_rows == ["1;2021-02-01", "2;2021-02-02", "3;layer:gold,grain:day"]


def test_move_does_not_overwrite_existing_destination(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError, match="could not be moved"):
        files.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
