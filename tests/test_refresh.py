"""End-to-end tests of the nightly refresh on a hand-verifiable CSV, covering reruns, failures and settings."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    line,
    make_lines_df,
    get_query_plan,
    collect_sorted_rows,
)
from tillhouse.cli import main
from tillhouse.plans import marts, nightly, tables
from tillhouse.plans.dimensions import CUSTOMER, load_dimension
from tillhouse.plans.gold import customer_segments, load_gold, write_marts
from tillhouse.plans.refresh import refresh
from tillhouse.plans.settings import Settings
from tillhouse.plans.silver import IncompleteLoadError, read_star
from tillhouse.plans.workspace import existing_warehouse
from tillhouse.sources.invoice_csv import read_files
from tillhouse.sources.serving import describe
from tillhouse.sources.stored import StoredTable, UnreadableTableError

FIRST_NIGHT = at("2021-05-02")
SECOND_NIGHT = at("2021-05-03")

# Synthetic data with missing values, a duplicate row, a cancellation, a lowercase "c" prefix and a malformed date.
SALES_CSV = """\
Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer_ID,Country
1001,A1,Blue mug,2,2021-01-03 09:00:00,2.50,11.0,France
1001,B2,,1,2021-01-03 09:00:00,10.00,11.0,France
1002,A1,Blue mug,4,2021-01-20 10:30:00,2.50,12.0,Spain
1002,A1,Blue mug,4,2021-01-20 10:30:00,2.50,12.0,Spain
C1003,D4,Lamp,-1,2021-04-01 08:00:00,30.00,16.0,Norway
1004,C3,Tea tin,3,2021-02-10 12:00:00,4.00,,France
1005,C3,Tea tin,-2,2021-02-15 12:00:00,4.00,13.0,Spain
c1006,A1,Blue mug,1,2021-03-01 15:00:00,2.50,14.0,
,A1,Blue mug,9,2021-03-02 15:00:00,2.50,11.0,France
1007,B2,,5,2021-03-05 16:00:00,10.00,11.0,France
1008,,Gift wrap,1,not-a-date,1.00,15.0,Spain
"""
EXPECTED_MARTS = {
    tables.REVENUE_MONTHLY: [
        (None, None, 1),
        (2021, 1, 35),
        (2021, 2, 4),
        (2021, 3, 52.5),
    ],
    tables.TOP_PRODUCTS: [
        (None, None, 1),
        ("A1", "Blue mug", 27.5),
        ("B2", "Unknown", 60),
        ("C3", "Tea tin", 4),
    ],
    tables.REVENUE_COUNTRY: [(None, 2.5), ("France", 77), ("Spain", 13)],
    tables.RFM_ANALYSIS: [
        (None, 24, 1, 12, 4, 1, 3, "New customers"),
        (11, 1, 2, 65, 1, 5, 5, "Long time big buy"),
        (12, 45, 1, 20, 5, 1, 4, "New customers"),
        (13, 19, 1, -8, 3, 2, 1, "Promising"),
        (14, 5, 1, 2.5, 2, 3, 2, "Need Attention"),
        (15, None, 1, 1, 1, 4, 1, "Others"),
    ],
}


@pytest.fixture
def sales_file(tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(SALES_CSV)
    return str(path)


def read_serving_table(warehouse, spec):
    return warehouse.spark.table(warehouse.served_name(spec))


def collect_serving_marts(warehouse):
    return {
        spec: collect_sorted_rows(read_serving_table(warehouse, spec))
        for spec in tables.GOLD
    }


def get_serving_row_counts(warehouse):
    return [
        read_serving_table(warehouse, spec).count()
        for spec in (tables.BRONZE, *tables.SILVER)
    ]


def test_initial_load_publishes_all_tables_with_labels(spark, sales_file, warehouse):
    refresh(spark, sales_file, warehouse.root, FIRST_NIGHT)
    assert get_serving_row_counts(warehouse) == [11, 6, 4, 3, 9, 9]
    assert collect_serving_marts(warehouse) == EXPECTED_MARTS
    assert collect_sorted_rows(read_serving_table(warehouse, tables.DIM_DATE))[:2] == [
        (1, None, None, None, None, None, None, None, True, FIRST_NIGHT, None),
        (2, date(2021, 1, 3), 2021, 1, 3, 1, 53, 1, True, FIRST_NIGHT, None),
    ]
    for spec in tables.LOAD_ORDER:
        assert_same_rows(read_serving_table(warehouse, spec), warehouse.read(spec))
        assert describe(spark, warehouse.served_name(spec)).labels == spec.labels
    with pytest.raises(ValueError, match="history only moves forward"):
        refresh(spark, sales_file, warehouse.root, at("2021-05-01"))


def test_partial_load_failure_serves_previous_marts_until_retry_succeeds(
    spark, sales_file, warehouse, monkeypatch
):
    refresh(spark, sales_file, warehouse.root, FIRST_NIGHT)
    original_replace = StoredTable.replace

    def fail_on_product_write(table, rows, tag=""):
        if table.spec == tables.DIM_PRODUCT:
            raise OSError("disk full")
        original_replace(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(StoredTable, "replace", fail_on_product_write)
        refresh(spark, sales_file, warehouse.root, SECOND_NIGHT)
    assert [warehouse.read(spec).count() for spec in tables.SILVER] == [12, 4, 6, 18, 9]
    assert get_serving_row_counts(warehouse) == [11, 6, 4, 3, 9, 9]
    with pytest.raises(IncompleteLoadError):
        load_gold(warehouse)

    refresh(spark, sales_file, warehouse.root, SECOND_NIGHT)
    assert get_serving_row_counts(warehouse) == [11, 12, 8, 6, 18, 9]
    assert collect_serving_marts(warehouse) == EXPECTED_MARTS
    assert collect_sorted_rows(
        read_serving_table(warehouse, tables.DIM_CUSTOMER).where("customer_id = 11")
    ) == [
        (1, 11, "France", False, FIRST_NIGHT, SECOND_NIGHT),
        (7, 11, "France", True, SECOND_NIGHT, None),
    ]


def test_unreadable_dimension_fails_load_instead_of_resetting_surrogate_keys(
    spark, sales_file, warehouse
):
    settings = Settings(inherited={"dim_customer": f"{warehouse.root}-lost"})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(spark, sales_file, warehouse.root, FIRST_NIGHT, settings)
    assert not any(
        warehouse.table(spec).exists()
        for spec in (tables.DIM_CUSTOMER, tables.FACT, *tables.GOLD)
    )


def test_missing_dimension_is_not_recreated_when_fact_exists(spark, warehouse):
    warehouse.store(tables.FACT, tables.FACT.empty(spark))
    with pytest.raises(UnreadableTableError, match="keys must not start over"):
        load_dimension(warehouse, CUSTOMER, make_lines_df([line()]), FIRST_NIGHT)


@pytest.mark.parametrize("lost", [slice(1), slice(None)], ids=["one", "all"])
def test_dimension_with_missing_data_files_fails_load(warehouse, as_if_large, lost):
    lines_df = make_lines_df(
        [line(customer_id=i, country=f"Land {i}") for i in range(10, 20)]
    )
    load_dimension(warehouse, CUSTOMER, lines_df, FIRST_NIGHT)
    assert len(list_data_files(warehouse.root)) > 1
    for path in sorted(list_data_files(warehouse.root))[lost]:
        path.unlink()
    with pytest.raises(UnreadableTableError, match="was stored as"):
        load_dimension(
            warehouse, CUSTOMER, make_lines_df([line(customer_id=99)]), SECOND_NIGHT
        )


def test_surrogate_keys_start_at_one_for_empty_dimension(warehouse):
    load_dimension(warehouse, CUSTOMER, make_lines_df([]), FIRST_NIGHT)
    load_dimension(
        warehouse, CUSTOMER, make_lines_df([line(customer_id=99)]), SECOND_NIGHT
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_CUSTOMER).select("customer_key", "customer_id")
    ) == [(1, 99)]


def test_incremental_refresh_ingests_each_file_once_and_recovers_from_failure(
    warehouse, tmp_path, monkeypatch, caplog
):
    header, *rows = SALES_CSV.splitlines(keepends=True)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "till 1.csv").write_text(header + "".join(rows[:4]))
    path_args = ["--input", str(landing_dir), "--warehouse", warehouse.root]
    main(
        ["refresh", "--incremental", *path_args, "--load-time", FIRST_NIGHT.isoformat()]
    )
    assert "names end with this run" in caplog.text
    initial_fact_files = list_data_files(warehouse.table(tables.FACT).path)

    (landing_dir / "till+2%.csv").write_text(
        header + "".join(rows[4:]).replace("Blue mug", "Navy mug")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(nightly, "append_sales", Mock(side_effect=OSError("disk full")))
        nightly.refresh_incrementally(warehouse, str(landing_dir), SECOND_NIGHT)
    assert get_serving_row_counts(warehouse) == [4, 2, 2, 2, 2, 4]

    expected_top_products = [
        ("A1", "Navy mug", 27.5) if row[0] == "A1" else row
        for row in EXPECTED_MARTS[tables.TOP_PRODUCTS]
    ]
    for load_time in ("2021-05-04", "2021-05-05"):
        nightly.refresh_incrementally(warehouse, str(landing_dir), at(load_time))
        assert get_serving_row_counts(warehouse) == [11, 6, 5, 3, 9, 9]
        assert collect_serving_marts(warehouse) == {
            **EXPECTED_MARTS,
            tables.TOP_PRODUCTS: expected_top_products,
        }
    warehouse.table(tables.FACT).expire()
    assert initial_fact_files < list_data_files(warehouse.root)


def test_incremental_refresh_shares_scans_across_steps(
    spark, sales_file, warehouse, stored_plans, monkeypatch
):
    # An existing fact row with no product or date and an orphaned customer key.
    existing_fact_df = make_df(
        tables.FACT.ddl, [(40, 70, None, None, None, "1", 1, "2", "2", None)]
    )
    warehouse.store_all(
        {
            spec: existing_fact_df if spec == tables.FACT else spec.empty(spark)
            for spec in tables.SILVER
        }
    )
    original_collect = type(existing_fact_df).collect
    monkeypatch.setattr(
        type(existing_fact_df),
        "collect",
        lambda df: stored_plans.append(get_query_plan(df)) or original_collect(df),
    )
    nightly.refresh_incrementally(warehouse, sales_file, FIRST_NIGHT)

    scan_counts = Counter(
        re.findall(r"Location: .*?/(\w+)/load=", "".join(stored_plans))
    )
    # One scan each to find unused keys, aggregate by invoice, aggregate by product and read null-date sales for publishing.
    assert scan_counts["fact_transaction"] == 4
    # One scan for customers, one for products, one for countries and dates, and three to assign transaction keys.
    assert scan_counts["bronze"] == 6
    assert collect_sorted_rows(
        warehouse.read(tables.FACT).select("transaction_key")
    ) == [(key,) for key in range(40, 50)]
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_CUSTOMER).select("customer_key")
    ) == [(key,) for key in range(71, 77)]
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_PRODUCT).select("product_key")
    ) == [(key,) for key in range(1, 5)]


def test_marts_from_invoice_totals_match_line_level_marts_with_nulls_and_duplicates(
    spark, awkward_data, either_size
):
    warehouse = existing_warehouse(spark, awkward_data)
    star = read_star(warehouse)
    fact_df = star.fact.union(star.fact)
    write_marts(warehouse, star._replace(fact=fact_df))
    segments_df = customer_segments(warehouse, fact_df, star.customers, star.dates)
    assert_same_rows(warehouse.read(tables.RFM_ANALYSIS), segments_df)
    assert_same_rows(
        warehouse.read(tables.REVENUE_MONTHLY),
        marts.monthly_revenue(fact_df, star.dates),
    )
    assert_same_rows(
        warehouse.read(tables.REVENUE_COUNTRY),
        marts.country_revenue(fact_df, star.countries),
    )


@pytest.mark.parametrize("blank", ["", "  ", None])
def test_refresh_rejects_blank_paths_before_writing(
    spark, sales_file, warehouse, blank
):
    with pytest.raises(ValueError, match="input path is empty"):
        refresh(spark, blank, warehouse.root, FIRST_NIGHT)
    with pytest.raises(ValueError, match="warehouse path is empty"):
        refresh(spark, sales_file, blank, FIRST_NIGHT)
    assert not Path(warehouse.root).exists()


def test_cli_applies_settings_file(spark, sales_file, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("""
        changed_only = true
        documented_segments = true
        databases = { silver = "shop_star", gold = "shop_marts" }
        names = { rfm_analysis = "segments" }
        folders = { rfm_analysis = "marketing/segments" }
        labels = { rfm_analysis = { owner = "marketing" } }
        """)
    path_args = [
        "--input",
        sales_file,
        "--warehouse",
        str(tmp_path / "shop"),
        "--settings",
        str(settings_path),
    ]
    for load_time in ("2021-05-02", "2021-05-03T02:00:00+02:00"):
        main(["refresh", *path_args, "--load-time", load_time])

    assert [
        spark.table(f"shop_star.{spec.name}").count() for spec in tables.SILVER
    ] == [6, 4, 3, 9, 9]
    assert collect_sorted_rows(spark.table("shop_marts.segments"))[0] == (
        11,
        1,
        2,
        65,
        5,
        5,
        5,
        "Champions",
    )
    assert describe(spark, "shop_marts.segments").labels == {
        **tables.RFM_ANALYSIS.labels,
        "owner": "marketing",
    }
    assert list_data_files(tmp_path / "shop/marketing/segments")


def test_settings_reject_unknown_table_name():
    with pytest.raises(ValueError, match="dim_costumer"):
        Settings.from_toml("names = { dim_costumer = 'customers' }")


def test_malformed_csv_fields_become_null_and_valid_fields_are_preserved(
    spark, tmp_path
):
    # The malformed records are synthetic.
    csv_lines = [
        "any header",
        '1,A,"Frame 7"", wide",2,2021-02-03 11:27:00,0.125,9007199254740993.0,"Korea, South",extra',
        "",
        '2, B ,,1.5,2021-02-30 10:15:00,"2,50",guest,Spain',
        "3,C",
    ]
    (tmp_path / "till.csv").write_bytes("\r\n".join(csv_lines).encode())
    assert collect_sorted_rows(read_files(spark, str(tmp_path))) == [
        (
            "1",
            "A",
            'Frame 7", wide',
            2,
            at("2021-02-03 11:27"),
            Decimal("0.125"),
            9007199254740993,
            "Korea, South",
        ),
        ("2", " B ", None, None, None, None, None, "Spain"),
        ("3", "C", None, None, None, None, None, None),
    ]
