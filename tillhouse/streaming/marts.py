"""Streaming aggregations for the marts. State holds unrounded sums, so rounding errors do not accumulate."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.lines import delay_days, is_sale, sales
from tillhouse.functions.money import EXACT_SUM_TYPE, to_cents, total
from tillhouse.operators.joins import union_all
from tillhouse.plans import rfm
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.schemas import DELIVERED_LINE, TableSpec
from tillhouse.streaming.sinks import (
    append_batch,
    for_each_batch,
    get_latest_records,
    overwrite_batch,
    start_upsert_stream,
)

LIVE_MONTHS = TableSpec(
    "live_revenue_monthly",
    "year int, month int, lines bigint, total_revenue decimal(18,2), batch bigint",
)
LIVE_DAYS = TableSpec(
    "live_revenue_daily",
    "invoice_day date, country string, lines bigint, total_revenue decimal(18,2), "
    "late_lines bigint, late_revenue decimal(18,2), batch bigint",
)
LATE_AND_UNDATED_LINES = TableSpec("late_and_undated_lines", DELIVERED_LINE)
LIVE_PRODUCTS = TableSpec(
    "live_products", f"stock_code string, revenue {EXACT_SUM_TYPE}, batch bigint"
)
LIVE_TOP_PRODUCTS = TableSpec(
    "live_top_products",
    f"place int, stock_code string, total_revenue decimal(18,2), revenue {EXACT_SUM_TYPE}",
)
LIVE_CUSTOMERS = TableSpec(
    "live_customers",
    "customer_id bigint, last_day date, frequency bigint, monetary decimal(18,2), batch bigint",
)

# Allowed lateness: a line is late if it is ingested more than this many days after its invoice day.
OPEN_DAYS = 7
# Aggregates by month, or by day and country, have few keys regardless of input volume.
_CALENDAR_STATE_STORES = 4
# Compaction interval in batches. The batches in between only append the totals that changed.
_BATCHES_PER_REWRITE = 20


def track_months(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Upsert monthly revenue into ``LIVE_MONTHS``. A late line updates its month, regardless of age."""
    by_month = sales(lines).groupBy(
        F.year("day").alias("year"), F.month("day").alias("month")
    )
    totals_df = by_month.agg(
        F.count("*").alias("lines"), to_cents(F.sum("revenue")).alias("total_revenue")
    )
    return start_upsert_stream(
        totals_df,
        warehouse.table(LIVE_MONTHS),
        ["year", "month"],
        state_stores=_CALENDAR_STATE_STORES,
    )


def track_days(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Upsert daily revenue per country into ``LIVE_DAYS``, aggregating on-time and late lines separately.

    Lateness is based on each line's ingestion time, not a watermark, so it does not depend on batch boundaries.
    """
    is_late = delay_days() > OPEN_DAYS
    by_day_and_country = sales(lines, "invoice_date").groupBy(
        F.col("day").alias("invoice_day"), "country"
    )
    totals_df = by_day_and_country.agg(
        F.count_if(~is_late).alias("lines"),
        to_cents(total("revenue", where=~is_late)).alias("total_revenue"),
        F.count_if(is_late).alias("late_lines"),
        to_cents(total("revenue", where=is_late)).alias("late_revenue"),
    )
    return start_upsert_stream(
        totals_df,
        warehouse.table(LIVE_DAYS),
        ["invoice_day", "country"],
        state_stores=_CALENDAR_STATE_STORES,
    )


def set_aside_late_lines(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Append late or undated sale lines, which are excluded from daily revenue, to ``LATE_AND_UNDATED_LINES``."""
    table = warehouse.table(LATE_AND_UNDATED_LINES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Late lines are rare, so rebalance to avoid writing one small file per input file.
        append_batch(table, batch_df.hint("rebalance"), batch_id)

    is_late_or_undated = F.isnull("invoice_date") | (delay_days() > OPEN_DAYS)
    return for_each_batch(
        lines.where(is_sale() & is_late_or_undated), table, write_batch
    )


def track_top_products(
    warehouse: Warehouse, lines: DataFrame, count: int = 10
) -> StreamingQuery:
    """Upsert product revenue into ``LIVE_PRODUCTS`` and refresh the ranking in ``LIVE_TOP_PRODUCTS``.

    Each batch emits only the changed totals and ranks them against the current top products. An unchanged product
    can only enter the ranking when a top product's revenue decreases, in which case all stored totals are ranked.
    """
    products_table = warehouse.table(LIVE_PRODUCTS)
    top_table = warehouse.table(LIVE_TOP_PRODUCTS)

    def get_candidates(batch_id: int) -> DataFrame:
        products_df = products_table.read()
        current_top_df = top_table.read_or_empty().select("stock_code", "revenue")
        updates_df = products_df.where(F.col("batch") == batch_id)
        comparison_df = updates_df.join(
            F.broadcast(current_top_df.toDF("stock_code", "before")), "stock_code"
        )
        if (
            current_top_df.count() < count
            or not comparison_df.where(F.col("revenue") < F.col("before")).isEmpty()
        ):
            return products_df
        return union_all([updates_df, current_top_df])

    def update_ranking(batch_id: int) -> None:
        top_df = (
            get_latest_records(get_candidates(batch_id), ["stock_code"])
            .orderBy(F.desc("revenue"), "stock_code")
            .limit(count)
        )
        ranking = F.sort_array(
            F.collect_list(F.struct(-F.col("revenue"), "stock_code", "revenue"))
        )
        ranked_df = top_df.agg(ranking.alias("ranking")).select(
            F.posexplode("ranking").alias("at", "product")
        )
        rank = (F.col("at") + 1).alias("place")
        rounded_revenue = to_cents("product.revenue").alias("total_revenue")
        overwrite_batch(
            top_table,
            ranked_df.select(
                rank, "product.stock_code", rounded_revenue, "product.revenue"
            ),
            batch_id,
        )

    totals_df = (
        sales(lines, "stock_code")
        .groupBy("stock_code")
        .agg(total("revenue").alias("revenue"))
    )
    return start_upsert_stream(
        totals_df,
        products_table,
        ["stock_code"],
        rewrite_every=_BATCHES_PER_REWRITE,
        then=update_ranking,
    )


def track_customers(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Upsert customer metrics into ``LIVE_CUSTOMERS``. Each invoice is counted once, when its first line arrives."""

    # Streaming deduplication has no map-side aggregation, so a very large invoice would skew a single shuffle task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    sales_df = sales(lines).select("customer_id", "invoice", "day", "revenue")
    invoices_df = sales_df.select("customer_id", "invoice")
    distinct_invoices_df = invoices_df.mapInArrow(
        deduplicate_batches, invoices_df.schema
    ).dropDuplicates()
    totals_df = (
        union_all([sales_df.drop("invoice"), distinct_invoices_df])
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("invoice").alias("frequency"),
            to_cents(F.sum("revenue")).alias("monetary"),
        )
    )
    return start_upsert_stream(
        totals_df,
        warehouse.table(LIVE_CUSTOMERS),
        ["customer_id"],
        rewrite_every=_BATCHES_PER_REWRITE,
    )


def read_customer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest ``LIVE_CUSTOMERS`` metrics. Recency changes daily for all rows, so it is computed on read."""
    customers_df = warehouse.read(LIVE_CUSTOMERS)
    return get_latest_records(customers_df, ["customer_id"]).select(
        "customer_id", "last_day", rfm.recency(customers_df), "frequency", "monetary"
    )
