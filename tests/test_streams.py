"""Tests for exactly-once stream processing, regardless of batch boundaries, arrival order and crashes."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    line,
    make_lines_df,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.cli import main
from tillhouse.plans import tables
from tillhouse.plans.incremental import add_missing_members
from tillhouse.session import configured
from tillhouse.sources.schemas import LINE_COLUMNS
from tillhouse.specifications import get_specification
from tillhouse.streaming import feeds, jobs, loads, marts, matching
from tillhouse.streaming.sinks import (
    STATE_STORES,
    TRIGGER_INTERVAL,
    get_latest_records,
    start_upsert_stream,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {STATE_STORES: 2}):
        yield


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail each stream once, after writing its second batch but before committing the checkpoint, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = feeds.catch_up
    crashed_sinks = set()

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and write_batch.__qualname__ not in crashed_sinks:
                crashed_sinks.add(write_batch.__qualname__)
                raise OSError("power cut")

        return original_foreach_batch(writer, write_and_crash)

    def catch_up_with_restart(stream_df, *streams):
        for start_stream in streams:
            try:
                original_catch_up(stream_df, start_stream)
            except StreamingQueryException as error:
                assert "power cut" in str(error)
                original_catch_up(stream_df, start_stream)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(feeds, "catch_up", catch_up_with_restart)
    yield
    assert crashed_sinks


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows as one landing file and runs a stream until it has caught up."""

    def write_and_process(rows, start_stream):
        make_lines_df(rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        feeds.catch_up(
            feeds.stream_lines(spark, str(tmp_path / "landing")), start_stream
        )

    return write_and_process


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_fact_load,
        jobs.stream_scd2_product,
        jobs.stream_revenue_monthly,
        jobs.stream_daily_country_revenue,
        jobs.stream_top_products,
        jobs.stream_rfm_metrics,
        jobs.stream_dedup_lines,
        jobs.stream_quick_cancellations,
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_data, crash_in_second_batch, job
):
    assert_same_rows(
        job(spark, awkward_data),
        query_duckdb(awkward_data, get_specification(job.__name__)),
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_bronze_ingests_each_file_once_with_file_name_and_single_timestamp(
    spark, request, crash_in_second_batch, data
):
    data_dir = request.getfixturevalue(data)
    columns = [*LINE_COLUMNS, "file_name"]
    bronze_df = jobs.stream_bronze_ingest(spark, data_dir)
    assert_same_rows(
        bronze_df.select(columns),
        query_duckdb(data_dir, get_specification("parsed_lines")).select(columns),
    )
    batch_result = query_duckdb(
        data_dir, get_specification("bronze_ingest")
    ).drop_columns("ingestion_time")
    assert_same_rows(bronze_df.drop("ingestion_time", "file_name"), batch_result)
    timestamp_counts_df = bronze_df.groupBy("file_name").agg(
        F.count_distinct("ingestion_time"), F.count_if(F.isnull("ingestion_time"))
    )
    assert {row[1:] for row in collect_sorted_rows(timestamp_counts_df)} == {(1, 0)}


def test_daily_window_closes_after_one_week_and_late_lines_are_quarantined(
    warehouse, crash_in_second_batch
):
    on_time = line("1", ingestion_time="2020-03-08 23:59")
    late = line("2", ingestion_time="2020-03-09")
    undated = line("3", invoice_date=None)
    cancelled = line("C4", ingestion_time="2020-03-16")
    streams = partial(marts.track_days, warehouse), partial(
        marts.set_aside_late_lines, warehouse
    )
    feeds.replay_lines(make_lines_df([on_time, late, undated, cancelled]), *streams)
    assert [
        row[2:]
        for row in collect_sorted_rows(warehouse.read(marts.LIVE_DAYS).drop("batch"))
    ] == [(1, 1, 1, 1)]
    assert_same_rows(
        warehouse.read(marts.LATE_AND_UNDATED_LINES), make_lines_df([late, undated])
    )


def test_product_can_leave_and_reenter_top_n(warehouse, deliver):
    top_products = []
    for stock_code, quantity in [("A", 5), ("B", 6), ("B", -2)]:
        deliver(
            [line("1", stock_code, quantity=quantity)],
            partial(marts.track_top_products, warehouse, count=1),
        )
        top_products += collect_sorted_rows(
            warehouse.read(marts.LIVE_TOP_PRODUCTS).drop("revenue")
        )
    assert top_products == [(1, "A", 5), (1, "B", 6), (1, "A", 5)]


def test_cancellation_arriving_long_before_sale_alerts_once(warehouse, deliver):
    start_stream = partial(matching.alert_on_quick_cancellations, warehouse)
    deliver(
        [
            line("C1", invoice_date="2020-03-01 10:00"),
            line("C2", invoice_date="2020-03-01 10:00:01"),
        ],
        start_stream,
    )
    deliver([line("8", invoice_date="2021-06-01")], start_stream)
    for _ in range(2):
        deliver([line("7", invoice_date="2020-02-29 10:00")], start_stream)
    assert collect_sorted_rows(warehouse.read(matching.QUICK_CANCELLATIONS)) == [
        (1, "A", "7", "C1")
    ]


def test_upsert_appends_only_changed_rows_between_compactions(warehouse, deliver):
    table = warehouse.table(marts.LIVE_CUSTOMERS)
    row_counts = []

    def start_line_count_stream(lines_df):
        null_columns = [
            F.lit(None).cast("date").alias("last_day"),
            F.lit(None).cast("decimal(18,2)").alias("monetary"),
        ]
        totals_df = lines_df.groupBy("customer_id").agg(
            F.count("*").alias("frequency"), *null_columns
        )
        return start_upsert_stream(totals_df, table, ["customer_id"], rewrite_every=3)

    for customer_ids in ([1, 2, None], [None], [1], [1]):
        deliver(
            [line(customer_id=customer_id) for customer_id in customer_ids],
            start_line_count_stream,
        )
        row_counts.append(table.read().count())
    assert row_counts == [3, 4, 5, 3]
    totals_df = get_latest_records(table.read(), ["customer_id"]).select(
        "customer_id", "frequency"
    )
    assert collect_sorted_rows(totals_df) == [(None, 2), (1, 3), (2, 1)]


@pytest.mark.parametrize(
    ("start", "stores"), [(marts.track_months, 4), (marts.track_top_products, 11)]
)
def test_growing_state_uses_session_shuffle_partitions(
    spark, warehouse, tmp_path, start, stores
):
    make_lines_df([line()]).write.parquet(str(tmp_path / "landing"))
    spark.conf.unset(STATE_STORES)
    with configured(spark, {"spark.sql.shuffle.partitions": 11}):
        query = start(warehouse, feeds.stream_lines(spark, str(tmp_path / "landing")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
        query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == stores
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)


def test_state_has_one_row_per_customer_and_per_customer_invoice_pair(
    spark, warehouse, tmp_path
):
    rows = [line(str(i % 5), customer_id=i % 2 or None, quantity=i) for i in range(200)]
    make_lines_df(rows).repartition(6).write.parquet(str(tmp_path / "landing"))
    query = marts.track_customers(
        warehouse, feeds.stream_lines(spark, str(tmp_path / "landing"))
    )
    query.awaitTermination()
    assert sorted(
        state_operator.numRowsTotal
        for state_operator in query.lastProgress.stateOperators
    ) == [2, 10]


def test_product_history_is_written_only_on_change_and_old_loads_expire(
    warehouse, deliver
):
    for day, description in enumerate(["Mug", "Mug", "Cup", "Jug"], start=2):
        rows = [line(description=description, ingestion_time=f"2020-03-0{day}")]
        deliver(rows, partial(loads.version_products, warehouse))
    table = warehouse.table(tables.DIM_PRODUCT)
    assert sorted(name for name in os.listdir(table.path) if "=" in name) == [
        "load=000002-full-batch-2",
        "load=000003-full-batch-3",
    ]
    assert collect_sorted_rows(table.read().select("product_key", "description")) == [
        (1, "Mug"),
        (2, "Cup"),
        (3, "Jug"),
    ]


def test_resolve_facts_rewrites_only_unresolved_rows(warehouse, deliver):
    add_missing_members(warehouse, make_lines_df([line("1", "A")]), at("2020-03-01"))
    deliver(
        [line("1", "A"), line("2", "B"), line("3", "C")],
        partial(loads.append_facts, warehouse),
    )
    table = warehouse.table(loads.LIVE_FACT)
    files_before = list_data_files(table.path)
    for day, stock_code in [(2, "B"), (3, "C")]:
        add_missing_members(
            warehouse, make_lines_df([line("4", stock_code)]), at(f"2020-03-0{day}")
        )
        loads.resolve_facts(warehouse)
    table.expire()
    assert collect_sorted_rows(table.read().select("product_key", "unresolved")) == [
        (1, False),
        (2, False),
        (3, False),
    ]
    assert [
        path.parent.name for path in files_before & list_data_files(table.path)
    ] == ["resolution=arrival"]


def test_stream_keeps_running_with_trigger_interval(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with configured(spark, {TRIGGER_INTERVAL: "50 milliseconds"}):
        query = marts.track_months(
            warehouse, feeds.stream_lines(spark, str(landing_dir), files_per_batch=1)
        )
    try:
        for expected_count in (1, 2):
            make_lines_df([line()]).coalesce(1).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert warehouse.read(marts.LIVE_MONTHS).first()["lines"] == expected_count
    finally:
        query.stop()


def test_cli_ingests_only_new_files_regardless_of_modification_time(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    file_counts = []
    landing_dir.mkdir()
    for file_name, mtime in [
        ("till 1.csv", 1_600_000_000),
        ("till+2%.csv", 1_500_000_000),
        (None, None),
    ]:
        if file_name:
            (landing_dir / file_name).write_text(
                "header\n1,A,Mug,1,2021-02-03 11:27:00,2.50,7.0,France\n"
            )
            os.utime(landing_dir / file_name, (mtime, mtime))
        main(
            [
                "stream",
                "bronze",
                "--input",
                str(landing_dir),
                "--warehouse",
                warehouse.root,
            ]
        )
        file_counts.append(len(list_data_files(warehouse.root)))
    assert file_counts == [1, 2, 2]
    assert collect_sorted_rows(
        warehouse.read(loads.LIVE_BRONZE).select("file_name")
    ) == [("till 1.csv",), ("till+2%.csv",)]
