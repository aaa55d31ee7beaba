"""Idempotent incremental loads that update only the data affected by new batches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, truncate_to_month, utc_day
from tillhouse.functions.lines import is_sale, all_not_null, sales
from tillhouse.functions.money import AMOUNT_TYPE, EXACT_SUM_TYPE, to_cents, total
from tillhouse.operators import history
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.pruning import build_date_filter
from tillhouse.operators.ranking import get_next_key
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, read_history
from tillhouse.plans.silver import build_transactions
from tillhouse.plans.tables import FACT, INVOICE_DAY, REVENUE_MONTHLY
from tillhouse.plans.warehouse import Warehouse, load_tag
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.schemas import DELIVERED_LINE, LINE_COLUMNS, TableSpec
from tillhouse.sources.stored import StoredTable

DAILY_SALES = TableSpec(
    "fact_sales",
    "invoice string, stock_code string, customer_id bigint, country string, quantity int, price decimal(18,4), "
    f"revenue decimal(18,4), ingestion_time timestamp, {INVOICE_DAY} date",
    partition_by=INVOICE_DAY,
)
LATEST_LINES = TableSpec(
    "latest_lines", f"{DELIVERED_LINE}, load_day date", partition_by="load_day"
)
REVENUE_LEDGER = TableSpec(
    "revenue_ledger",
    f"invoice_month date, ingestion_time timestamp, lines bigint, revenue {EXACT_SUM_TYPE}",
)


def append_to_fact(warehouse: Warehouse, lines: DataFrame, load_time: datetime) -> None:
    """Append the sales in ``lines`` to the fact table. Only members without a current version get a new one."""
    if not warehouse.table(FACT).has_load(load_tag(load_time)):
        add_missing_members(warehouse, lines.where(is_sale()), load_time)
        append_sales(warehouse, lines, load_time)


def append_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    load_time: datetime,
    first_key: int | None = None,
) -> None:
    """Append sales with current dimension keys. Transaction keys continue from the last append, which has the maximum.

    Pass ``first_key`` to avoid a scan when the next transaction key is already known.
    """
    fact = warehouse.table(FACT)
    histories = [warehouse.read(dimension.table) for dimension in DIMENSIONS]
    if first_key is None:
        first_key = get_next_key(fact.read_recent(), "transaction_key")
    fact.append(build_transactions(lines, histories, first_key), load_tag(load_time))


def add_missing_members(
    warehouse: Warehouse,
    lines: DataFrame,
    load_time: datetime,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Insert a current version for each member in ``lines`` that has none. Existing versions are unchanged."""
    tag = load_tag(load_time)

    def insert_members(dimension: Dimension) -> None:
        table = warehouse.table(dimension.table)
        scd2_columns = dimension.shape
        if not table.has_load(tag):
            existing = read_history(warehouse, dimension)
            members = dimension.members(lines).where(all_not_null(scd2_columns.member))
            missing = members.join(
                history.get_current_keys(existing, scd2_columns),
                scd2_columns.member,
                "anti",
            )
            table.append(
                history.open_versions(
                    missing,
                    scd2_columns,
                    load_time,
                    get_next_key(existing, scd2_columns.key),
                ),
                tag,
            )

    run_concurrently(warehouse.spark, insert_members, dimensions)


def build_daily_sales(lines: DataFrame) -> DataFrame:
    """Filter invoice lines to sales and project them to the ``DAILY_SALES`` schema."""
    sales_lines = sales(lines).withColumns(
        {INVOICE_DAY: F.col("day"), "revenue": F.col("revenue").cast(AMOUNT_TYPE)}
    )
    return sales_lines.select(DAILY_SALES.columns)


def reload_days(table: StoredTable, lines: DataFrame, since: datetime) -> None:
    """Overwrite only the ``DAILY_SALES`` partitions affected by sales ingested at or after ``since``.

    Each affected partition keeps its rows ingested before ``since`` and takes all later rows from ``lines``.
    """
    is_new = F.col("ingestion_time") >= timestamp_literal(since)
    new_sales = build_daily_sales(lines.where(is_new))
    table.replace_partitions(
        table.read()
        .where(build_date_filter(new_sales, INVOICE_DAY) & ~is_new)
        .unionByName(new_sales)
    )


def summarize_reloaded_days(stored_sales: DataFrame, since: datetime) -> DataFrame:
    """Return each day's line count and revenue, and whether :func:`reload_days` kept, added or rewrote it."""
    daily_stats = stored_sales.groupBy(INVOICE_DAY).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("ingestion_time") >= timestamp_literal(since)).alias(
            "new_lines"
        ),
        to_cents(F.sum("revenue")).alias("total_revenue"),
    )
    action = F.when(F.col("new_lines") == 0, "kept").when(
        F.col("new_lines") == F.col("lines"), "added"
    )
    return daily_stats.withColumn("action", action.otherwise("rewritten"))


def find_resent_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices that appear in multiple batches, with their ``first_sent`` and ``last_sent`` ingestion times."""
    by_invoice = lines.where(all_not_null("invoice")).groupBy("invoice")
    time_ranges = by_invoice.agg(
        F.min("ingestion_time").alias("first_sent"),
        F.max("ingestion_time").alias("last_sent"),
    )
    return materialize(time_ranges.where(F.col("first_sent") < F.col("last_sent")))


def merge_resent_invoices(table: StoredTable, lines: DataFrame) -> None:
    """Upsert complete batches into a ``LATEST_LINES`` table, keeping the latest version of each invoice.

    Replaying a batch overwrites its existing rows, so lines with a null invoice are stored exactly once. One scan
    of the stored invoice numbers and ingestion times finds the partitions with superseded lines. Only those and
    the partitions of the incoming batches are read in full and rewritten.
    """
    incoming = lines.select(
        *LINE_COLUMNS, "ingestion_time", utc_day("ingestion_time").alias("load_day")
    )
    if not table.exists():
        table.replace(_drop_superseded_lines(incoming, find_resent_invoices(incoming)))
        return

    key_columns = ["invoice", "ingestion_time", "load_day"]
    new_keys = materialize(incoming.select(key_columns).distinct())
    other_batches = lookup_join(
        table.read(),
        new_keys.select("ingestion_time").distinct(),
        ["ingestion_time"],
        "anti",
    )
    matched_keys = materialize(
        lookup_join(
            other_batches.select(key_columns),
            new_keys.select("invoice"),
            ["invoice"],
            "semi",
        ).distinct()
    )
    resent = find_resent_invoices(matched_keys.unionByName(new_keys))
    superseded_keys = matched_keys.join(resent, "invoice").where(
        F.col("ingestion_time") < F.col("last_sent")
    )
    affected_days = materialize(
        union_all([new_keys, superseded_keys]).select("load_day").distinct()
    )
    merged = other_batches.where(
        build_date_filter(affected_days, "load_day")
    ).unionByName(incoming)
    table.replace_partitions(
        _drop_superseded_lines(merged, resent),
        cleared=[row.load_day for row in affected_days.collect()],
    )


def _drop_superseded_lines(lines: DataFrame, resent: DataFrame) -> DataFrame:
    """Drop lines superseded by a later batch. Resent invoices are rare, so the lookup is limited to those."""
    is_latest = F.isnull("last_sent") | (F.col("ingestion_time") == F.col("last_sent"))
    return (
        lookup_join(lines, resent.drop("first_sent"), ["invoice"])
        .where(is_latest)
        .select(lines.columns)
    )


def restate_monthly_revenue(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert complete batches into the revenue ledger, rebuild the monthly mart from it, and return the ledger.

    The ledger stores one unrounded total per batch and invoice month, so historical lines are never reprocessed.
    """
    new_entries = materialize(
        sales(lines)
        .groupBy(truncate_to_month("day").alias("invoice_month"), "ingestion_time")
        .agg(F.count("*").alias("lines"), total("revenue").alias("revenue"))
    )
    unchanged_entries = (
        warehouse.table(REVENUE_LEDGER)
        .read_or_empty()
        .join(new_entries, "ingestion_time", "anti")
    )
    ledger = warehouse.store(REVENUE_LEDGER, unchanged_entries.unionByName(new_entries))
    by_month = ledger.groupBy(
        F.year("invoice_month").alias("year"), F.month("invoice_month").alias("month")
    )
    warehouse.table(REVENUE_MONTHLY).replace(
        by_month.agg(to_cents(F.sum("revenue")).alias("total_revenue"))
    )
    return ledger


def summarize_restatements(ledger: DataFrame) -> DataFrame:
    """Return the lines and revenue added per invoice month and load month, with the running revenue total."""
    deltas = ledger.groupBy(
        "invoice_month",
        truncate_to_month(utc_day("ingestion_time")).alias("load_month"),
    ).agg(F.sum("lines").alias("added_lines"), F.sum("revenue").alias("revenue"))
    cumulative_window = Window.partitionBy("invoice_month").orderBy("load_month")
    return deltas.select(
        "invoice_month",
        "load_month",
        "added_lines",
        to_cents("revenue").alias("added_revenue"),
        to_cents(F.sum("revenue").over(cumulative_window)).alias("total_revenue"),
        (F.row_number().over(cumulative_window) > 1).alias("is_restatement"),
    )
