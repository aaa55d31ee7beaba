"""Tests for the query plan properties that determine how jobs scale to large datasets."""

import re
from datetime import date

from tests.support import get_query_plan
from tillhouse.plans import dimensions, marts, tables
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.reports import jobs as reports
from tillhouse.sources.inputs import read_lines


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_date_range_filter_prunes_partitions(spark, awkward_data):
    plan = get_query_plan(
        reports.fact_date_range_report(
            spark, awkward_data, date(2019, 9, 1), date(2019, 9, 2)
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2019-09-01.*<= 2019-09-02", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(reports.cohort_retention(spark, small_data))
    assert get_scanned_columns(plan) == [
        {"invoice", "quantity", "invoice_date", "price", "customer_id"}
    ]
    assert "Not(StringStartsWith(invoice,C))" in plan
    assert "IsNotNull(customer_id)" in plan


def test_dimension_deduplication_applies_window_group_limit_before_shuffle(
    spark, small_data
):
    plan = get_query_plan(dimensions.customers(read_lines(spark, small_data)))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_top_products_prunes_and_aggregates_fact_before_join(
    spark, small_data, as_if_large
):
    warehouse = existing_warehouse(spark, small_data)
    plan = get_query_plan(
        marts.top_products(
            warehouse.read(tables.FACT), warehouse.read(tables.DIM_PRODUCT)
        )
    )
    assert get_scanned_columns(plan)[0] == {"product_key", "revenue"}
    assert re.search(
        r"TakeOrderedAndProject.*Join.*HashAggregate.*Scan parquet",
        plan.split("\n\n")[0],
        re.DOTALL,
    )
