"""Tests that incremental loads are idempotent and only touch affected partitions."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    line,
    make_lines_df,
    collect_sorted_rows,
)
from tillhouse.plans import incremental, maintenance, tables
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.silver import read_star
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.quality import audits
from tillhouse.sources.inputs import read_lines


def get_unchanged_partitions(files_before, table):
    table.expire()
    return sorted(
        {path.parent.name for path in files_before & list_data_files(table.path)}
    )


def test_append_reuses_current_keys_inserts_new_members_and_is_idempotent(warehouse):
    incremental.append_to_fact(
        warehouse, make_lines_df([line("1", "B")]), at("2020-03-02")
    )
    files_before = list_data_files(warehouse.root)
    new_lines_df = make_lines_df(
        [line("3", "A", customer_id=None), line("2", "B"), line("C4", "Z")]
    )
    for _ in range(2):
        incremental.append_to_fact(warehouse, new_lines_df, at("2020-03-03"))

    star = read_star(warehouse)
    keys_df = star.fact.select(
        "transaction_key", "invoice", "product_key", "customer_key"
    )
    assert collect_sorted_rows(keys_df) == [
        (1, "1", 1, 1),
        (2, "2", 1, 1),
        (3, "3", 2, None),
    ]
    assert collect_sorted_rows(
        star.products.select("product_key", "stock_code", "is_current")
    ) == [(1, "B", True), (2, "A", True)]
    assert files_before < list_data_files(warehouse.root)


def test_reload_overwrites_only_partitions_with_new_lines(warehouse):
    old_rows = [
        line("1", invoice_date="2020-02-01"),
        line("2"),
        line("3", invoice_date=None),
    ]
    new_rows = [
        line("4", ingestion_time="2020-04-01"),
        line("5", invoice_date=None, ingestion_time="2020-04-02"),
    ]
    table = warehouse.table(incremental.DAILY_SALES)
    lines_df = make_lines_df(old_rows + new_rows)
    table.replace(incremental.build_daily_sales(make_lines_df(old_rows)))
    files_before = list_data_files(table.path)
    for _ in range(2):
        incremental.reload_days(table, lines_df, at("2020-04-01"))
        assert_same_rows(table.read(), incremental.build_daily_sales(lines_df))
    assert get_unchanged_partitions(files_before, table) == [
        "invoice_date_date=2020-02-01"
    ]


JANUARY_BATCH = [
    line("1", ingestion_time="2020-01-05"),
    line(None, ingestion_time="2020-01-05"),
]
FEBRUARY_BATCH = [
    line("2", "A", ingestion_time="2020-02-05"),
    line("2", "B", ingestion_time="2020-02-05"),
]
MARCH_BATCH = [line("2", "C"), line("2", "C"), line(None)]


@pytest.mark.parametrize(
    "loads",
    [
        [JANUARY_BATCH + FEBRUARY_BATCH, MARCH_BATCH, MARCH_BATCH],
        [MARCH_BATCH, FEBRUARY_BATCH, [], JANUARY_BATCH],
    ],
)
def test_invoice_merge_is_order_independent_and_can_empty_a_partition(warehouse, loads):
    table = warehouse.table(incremental.LATEST_LINES)
    for batch in loads:
        incremental.merge_resent_invoices(table, make_lines_df(batch))
    assert_same_rows(
        table.read().drop("load_day"), make_lines_df(JANUARY_BATCH + MARCH_BATCH)
    )


def test_invoice_merge_overwrites_only_affected_partitions(warehouse):
    table = warehouse.table(incremental.LATEST_LINES)
    unrelated_batch = [line("9", ingestion_time="2020-02-06")]
    incremental.merge_resent_invoices(
        table, make_lines_df(JANUARY_BATCH + FEBRUARY_BATCH + unrelated_batch)
    )
    files_before = list_data_files(table.path)
    incremental.merge_resent_invoices(table, make_lines_df(MARCH_BATCH))
    assert_same_rows(
        table.read().drop("load_day"),
        make_lines_df(JANUARY_BATCH + unrelated_batch + MARCH_BATCH),
    )
    assert get_unchanged_partitions(files_before, table) == [
        "load_day=2020-01-05",
        "load_day=2020-02-06",
    ]


def test_invoice_merge_runs_column_pruned_scan_then_partition_pruned_scan(
    spark, warehouse, stored_plans
):
    table = warehouse.table(incremental.LATEST_LINES)
    incremental.merge_resent_invoices(
        table, make_lines_df(JANUARY_BATCH + FEBRUARY_BATCH)
    )
    stored_plans.clear()
    incremental.merge_resent_invoices(table, make_lines_df(MARCH_BATCH))
    key_scan, rewrite_scan = re.findall(
        r"\) Scan parquet.*?ReadSchema: \S+", "".join(stored_plans), re.DOTALL
    )
    assert "ReadSchema: struct<invoice:string,ingestion_time:timestamp>" in key_scan
    scanned_partitions = re.findall(
        r"2020-\d\d-\d\d", rewrite_scan.partition("PartitionFilters")[2]
    )
    assert sorted(scanned_partitions) == ["2020-02-05", "2020-03-02"]


def test_monthly_revenue_is_restated_incrementally_and_rounded_once(warehouse):
    first_row = line(price="0.004")
    late_row = line(price="0.004", ingestion_time="2020-05-01")
    for row in (first_row, late_row, late_row):
        incremental.restate_monthly_revenue(warehouse, make_lines_df([row]))
    assert [str(value) for value in warehouse.read(tables.REVENUE_MONTHLY).first()] == [
        "2020",
        "3",
        "0.01",
    ]
    assert warehouse.read(incremental.REVENUE_LEDGER).count() == 2


def test_repair_fact_keys_remaps_closed_versions_to_current(spark, awkward_data):
    warehouse = existing_warehouse(spark, awkward_data)

    def count_rows_by_status(dimension):
        audit_df = audits.summarize_key_statuses(
            warehouse.read(tables.FACT), warehouse.read(dimension.table), dimension
        )
        return dict(collect_sorted_rows(audit_df.select("status", "fact_rows")))

    status_counts = list(map(count_rows_by_status, DIMENSIONS))
    maintenance.repair_fact_keys(warehouse)
    for dimension, before in zip(DIMENSIONS, status_counts, strict=True):
        assert before["closed"] > 0
        assert count_rows_by_status(dimension) == {
            **before,
            "closed": 0,
            "current": before["current"] + before["closed"],
        }


def test_reconciliation_detects_missing_fact_and_mart_rows(
    spark, awkward_data, warehouse
):
    lines_df = read_lines(spark, awkward_data)
    incremental.restate_monthly_revenue(warehouse, lines_df)
    fact_df = incremental.build_daily_sales(lines_df)
    mart_df = warehouse.read(tables.REVENUE_MONTHLY)

    def get_unbalanced_months(fact_df, mart_df):
        return collect_sorted_rows(
            audits.reconcile(lines_df, fact_df, mart_df)
            .where("NOT balanced")
            .select("year", "month")
        )

    assert get_unbalanced_months(fact_df, mart_df) == []
    assert get_unbalanced_months(fact_df.where("invoice <> '200'"), mart_df) == [
        (None, None)
    ]
    assert get_unbalanced_months(
        fact_df, mart_df.where("year IS DISTINCT FROM 1969")
    ) == [(1969, 12)]
