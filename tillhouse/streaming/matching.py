"""Streams that match each line against the full history: deduplication and quick cancellation alerts.

Matching lines have the same or adjacent invoice days, regardless of arrival time. History is therefore kept
in tables organised by day instead of in executor state, and each batch reads only the days it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import SECONDS_PER_DAY, truncate_to_month, utc_day
from tillhouse.functions.lines import is_cancellation, is_sale, all_not_null
from tillhouse.operators.joins import join_many_to_many, prefilter
from tillhouse.operators.pruning import build_date_filter
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.schemas import LINE, LINE_COLUMNS, TableSpec
from tillhouse.streaming.sinks import append_batch, for_each_batch

DISTINCT_LINES = TableSpec(
    "distinct_lines",
    f"{LINE}, day date, month date",
    partition_by="month",
    sort_by=("day",),
)
ORDER_ACTIVITY = TableSpec(
    "order_activity",
    "customer_id bigint, stock_code string, invoice string, earliest timestamp, latest timestamp, day date, month date",
    partition_by="month",
    sort_by=("day",),
)
QUICK_CANCELLATIONS = TableSpec(
    "quick_cancellations",
    "customer_id bigint, stock_code string, sale_invoice string, cancel_invoice string",
    sort_by=("cancel_invoice",),
)


def drop_copies(warehouse: Warehouse, lines: DataFrame) -> StreamingQuery:
    """Deduplicate on all eight line columns and append previously unseen lines to ``DISTINCT_LINES``."""
    table = warehouse.table(DISTINCT_LINES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = _with_day(batch_df).withColumn("is_new", F.lit(True))
        if table.exists():
            candidates_df = candidates_df.unionByName(
                _filter_to_batch_invoices(table.read(), candidates_df)
            )
        deduplicated_df = candidates_df.groupBy(DISTINCT_LINES.columns).agg(
            F.every("is_new").alias("is_new")
        )
        append_batch(table, deduplicated_df.where("is_new").drop("is_new"), batch_id)

    return for_each_batch(lines.select(*LINE_COLUMNS), table, write_batch)


def _filter_to_batch_invoices(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored lines that the batch may duplicate, to avoid shuffling entire days for a few late lines."""
    invoice_hash = F.xxhash64("invoice").alias("invoice_hash")
    invoices_df = materialize(batch_df.select("month", "day", invoice_hash).distinct())
    pruned_df = existing_df.where(
        build_date_filter(invoices_df, "month", "day")
    ).select("*", invoice_hash)
    return prefilter(pruned_df, invoices_df.select("invoice_hash")).select(
        *existing_df.columns, F.lit(False).alias("is_new")
    )


def alert_on_quick_cancellations(
    warehouse: Warehouse, lines: DataFrame
) -> StreamingQuery:
    """Append sales cancelled by the same customer within 24 hours to ``QUICK_CANCELLATIONS``, once per match."""
    activity_table = warehouse.table(ORDER_ACTIVITY)
    alerts_table = warehouse.table(QUICK_CANCELLATIONS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_lines = _with_day(batch_df).groupBy(
            "customer_id", "stock_code", "invoice", "day", "month"
        )
        new_df = materialize(
            grouped_lines.agg(
                F.min("invoice_date").alias("earliest"),
                F.max("invoice_date").alias("latest"),
            )
        )
        existing_df = _filter_to_adjacent_days(
            activity_table.read_or_empty(), new_df
        ).withColumn("is_new", F.lit(False))
        matches_df = materialize(
            _match_quick_cancellations(
                existing_df.unionByName(new_df.withColumn("is_new", F.lit(True)))
            )
        )
        # Two invoices can match on several days, so deduplicate against existing alerts by invoice number, not by day.
        min_invoice, max_invoice = matches_df.agg(
            F.min("cancel_invoice"), F.max("cancel_invoice")
        ).first()
        existing_alerts_df = prefilter(
            alerts_table.read_or_empty().where(
                F.col("cancel_invoice").between(min_invoice, max_invoice)
            ),
            matches_df,
        )
        rows_by_table = {
            alerts_table: matches_df.join(
                existing_alerts_df, matches_df.columns, "anti"
            ),
            activity_table: new_df,
        }
        run_concurrently(
            warehouse.spark,
            lambda table: append_batch(table, rows_by_table[table], batch_id),
            rows_by_table,
        )

    required_columns = ["customer_id", "stock_code", "invoice", "invoice_date"]
    eligible_df = lines.where(
        all_not_null(*required_columns) & (is_cancellation() | (F.col("quantity") > 0))
    )
    return for_each_batch(
        eligible_df.select(required_columns), alerts_table, write_batch
    )


def _filter_to_adjacent_days(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows dated within one day of any day in the batch."""
    nearby_day = F.explode(
        F.array(F.date_sub("day", 1), "day", F.date_add("day", 1))
    ).alias("day")
    days_df = (
        batch_df.select("day")
        .distinct()
        .select(nearby_day)
        .withColumn("month", truncate_to_month("day"))
    )
    return existing_df.where(build_date_filter(days_df, "month", "day"))


def _match_quick_cancellations(activity_df: DataFrame) -> DataFrame:
    """Return the distinct sale and cancellation pairs within 24 hours where at least one side is new.

    Each invoice's earliest and latest timestamps per day are enough for an exact result: same-day matches
    depend only on the order of the two lines, and next-day matches only on the time between them.
    """
    cancellations_df = activity_df.where(is_cancellation()).select(
        "customer_id",
        "stock_code",
        F.struct("invoice", "earliest", "latest", "day", "is_new").alias("cancel"),
        F.explode(F.array("day", F.date_sub("day", 1))).alias("day"),
    )
    is_same_day_match = F.col("cancel.latest") >= F.col("earliest")
    is_next_day_match = (
        F.unix_micros("cancel.earliest") - F.unix_micros("latest")
        <= SECONDS_PER_DAY * 1_000_000
    )
    is_within_window = F.when(
        F.col("cancel.day") == F.col("day"), is_same_day_match
    ).otherwise(is_next_day_match)
    return (
        join_many_to_many(
            activity_df.where(is_sale()),
            cancellations_df,
            ["customer_id", "stock_code", "day"],
        )
        .where(is_within_window & (F.col("is_new") | F.col("cancel.is_new")))
        .select("customer_id", "stock_code", "invoice", "cancel.invoice")
        .toDF(*QUICK_CANCELLATIONS.columns)
        .distinct()
    )


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", utc_day("invoice_date")).withColumn(
        "month", truncate_to_month("day")
    )
