"""Tests for reports and data quality checks, using small synthetic inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests import datasets
from tests.support import (
    assert_same_rows,
    at,
    line,
    make_lines_df,
    collect_rows,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.plans import jobs as plans
from tillhouse.plans import tables
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.quality import deliveries, feed, spelling
from tillhouse.reports import jobs, prices
from tillhouse.sources.inputs import read_archive
from tillhouse.specifications import get_specification


def sale(month, stock_code, quantity, price, invoice="1"):
    return line(
        invoice,
        stock_code,
        invoice_date=f"2020-{month:02}-15",
        quantity=quantity,
        price=price,
    )


def test_monthly_bridge_accounts_for_all_lines_and_includes_month_without_sales():
    january = [sale(1, "A", 10, "2"), sale(1, "B", 1, "5"), sale(1, None, 1, "3")]
    february = [
        sale(2, "A", 15, "3"),
        sale(2, "C", 2, "4"),
        sale(2, "A", -1, "3"),
        sale(2, "A", 9, "9", invoice="C1"),
    ]
    assert collect_sorted_rows(
        prices.monthly_bridge(
            make_lines_df([*january, *february, sale(4, "A", 1, "1")])
        )
    ) == [
        # month, previous, gained, lost, volume, other, price, total
        (date(2020, 1, 1), 0, 25, 0, 0, 3, 0, 28),
        (date(2020, 2, 1), 28, 8, -5, 10, -6, 15, 50),
        (date(2020, 3, 1), 50, 0, -53, 0, 3, 0, 0),
        (date(2020, 4, 1), 0, 1, 0, 0, 0, 0, 1),
    ]


def test_revenue_bridge_matches_trend_and_components_sum_to_total(spark, sample_data):
    bridge_rows = collect_rows(jobs.revenue_bridge(spark, sample_data))
    trend_by_month = {
        date(*row[:2], 1): row[2]
        for row in collect_rows(jobs.revenue_trend(spark, sample_data))
    }
    assert {
        month: revenue for month, *_, revenue in bridge_rows if revenue
    } == trend_by_month
    assert all(sum(components) == revenue for _, *components, revenue in bridge_rows)


def test_price_periods_ignore_outliers_and_ties_but_detect_price_changes():
    prices_by_month = {
        1: ["2"] * 3,
        2: ["20"],
        3: ["2"] * 3 + ["20"] * 3,
        4: ["2"],
        5: ["2.5"],
        7: ["2.5", "2.5", "2"],
    }
    rows = [
        sale(month, "A", 1, price, f"{month}-{i}")
        for month, month_prices in prices_by_month.items()
        for i, price in enumerate(month_prices)
    ]
    assert collect_sorted_rows(
        prices.price_periods(make_lines_df([*rows, *[rows[3]] * 4]))
    ) == [
        ("A", date(2020, 1, 1), date(2020, 5, 1), 2, None),
        ("A", date(2020, 5, 1), None, Decimal("2.5"), 0.25),
    ]


def test_invoice_with_null_and_non_null_values_is_a_conflict():
    conflicting_rows = [
        line("1"),
        line("1", country=None),
        line("2"),
        line("2", customer_id=2, invoice_date=None),
    ]
    consistent_rows = [
        line("3", country=None),
        line("3", country=None, invoice_date="2020-03-01 23:59"),
    ]
    conflicts = collect_sorted_rows(
        feed.find_conflicting_invoices(
            make_lines_df(conflicting_rows + consistent_rows)
        )
    )
    assert conflicts == [("1", "country", 2, 2), ("2", "day,customer_id", 2, 2)]


def test_arrival_delay_cumulative_share_reaches_one_per_month():
    rows = [
        line(),
        line(),
        line(quantity=3),
        line(ingestion_time="2020-03-11"),
        line("C1"),
        line(invoice_date=None),
    ]
    march = date(2020, 3, 1)
    assert collect_sorted_rows(
        deliveries.summarize_arrival_delays(make_lines_df(rows))
    ) == [(march, 1, 3, 5, 0.75), (march, 10, 1, 1, 1.0)]


def test_resent_invoice_is_diffed_by_product():
    resent_rows = [
        line("1", stock_code, quantity=quantity, ingestion_time="2020-03-05")
        for stock_code, quantity in zip("ABD", (1, 4, 2))
    ]
    changes_df = deliveries.diff_resent_invoices(
        make_lines_df(
            [*(line("1", stock_code) for stock_code in "ABC"), *resent_rows, line("2")]
        )
    )
    assert collect_sorted_rows(
        changes_df.drop("invoice", "first_sent", "last_sent")
    ) == [
        ("B", "changed", 1, 4, 3),
        ("C", "removed", 1, 0, -1),
        ("D", "added", 0, 2, 2),
    ]


def test_sales_extract_joins_expired_versions_and_leaves_anonymous_sales_unsegmented(
    spark, tmp_path
):
    expired_scd_values = (False, "2019-07-01", "2019-08-01")
    day = date(2019, 7, 5)
    input_tables = {
        "prior_dim_customer": [(1, 70, "Peru", *expired_scd_values)],
        "prior_dim_product": [(2, "A", "Mug", *expired_scd_values)],
        "prior_dim_country": [(3, "Chile", *expired_scd_values)],
        "prior_fact": [
            (1, 1, 2, 3, None, "10", 2, "3", "6", day),
            (2, None, 9, None, None, "11", 1, "1", "1", None),
        ],
    }
    assert collect_sorted_rows(
        jobs.sales_extract(spark, datasets.write(tmp_path, input_tables))
    ) == [
        (1, "10", 70, "Peru", "Need Attention", "A", "Mug", "Chile", 2, 3, 6, day),
        (2, "11", None, None, None, None, None, None, 1, 1, 1, None),
    ]


def test_every_parsed_line_is_either_quarantined_or_accepted(
    spark, awkward_data, warehouse
):
    feed.validate_files(warehouse, read_archive(spark, awkward_data))
    parsed_rows = collect_sorted_rows(
        query_duckdb(awkward_data, get_specification("parsed_lines")).select(
            feed.ACCEPTED.columns
        )
    )
    quarantined_keys = [
        row[:2] for row in collect_sorted_rows(warehouse.read(feed.QUARANTINE))
    ]
    accepted_rows = collect_sorted_rows(warehouse.read(feed.ACCEPTED))
    assert accepted_rows == [
        row for row in parsed_rows if row[:2] not in quarantined_keys
    ]
    assert (
        0
        < len(accepted_rows)
        == len(parsed_rows) - len(quarantined_keys)
        < len(parsed_rows)
    )


@pytest.mark.parametrize("spec", tables.GOLD, ids=lambda spec: spec.name)
def test_mart_job_result_matches_stored_table(spark, awkward_data, monkeypatch, spec):
    warehouse = existing_warehouse(spark, awkward_data)
    monkeypatch.setattr(plans, "existing_warehouse", lambda *_: warehouse)
    assert_same_rows(
        getattr(plans, spec.name)(spark, awkward_data), warehouse.read(spec)
    )


def test_standardise_merges_case_padding_and_unicode_variants_but_not_accents(
    warehouse,
):
    spellings = ["Café", "Café", " CAFÉ", "Cafe", "a b", "a  b", "A B", "", "  ", None]
    standardised_df = spelling.standardise(
        warehouse, make_lines_df(line(description=text) for text in spellings)
    )
    assert collect_sorted_rows(warehouse.read(spelling.REPLACED_SPELLINGS)) == [
        ("description", "  ", "", 1),
        ("description", " CAFÉ", "Café", 1),
        ("description", "a b", "A B", 1),
    ]
    assert collect_sorted_rows(
        standardised_df.where("changed").select("description")
    ) == [("",), ("A B",), ("Café",)]
    assert spelling.standardise(warehouse, standardised_df).where("changed").isEmpty()
    assert {
        ingestion_time
        for (ingestion_time,) in collect_rows(standardised_df.select("ingestion_time"))
    } == {at("2020-03-02")}
