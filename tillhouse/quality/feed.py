"""Data quality checks for raw point-of-sale data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillhouse.functions.dates import format_utc, utc_day
from tillhouse.functions.lines import is_sale, all_not_null, sales
from tillhouse.functions.money import AMOUNT_TYPE, line_revenue, to_cents, total
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize
from tillhouse.sources.invoice_csv import validate_lines
from tillhouse.sources.schemas import ARCHIVED_LINE, LINE, LINE_COLUMNS, TableSpec

QUARANTINE = TableSpec(
    "quarantined_lines", f"{ARCHIVED_LINE}, field_count int, faults string"
)
ACCEPTED = TableSpec("accepted_lines", f"file_name string, line_no bigint, {LINE}")


def validate_files(warehouse: Warehouse, archive: DataFrame) -> None:
    """Write invalid raw lines and their validation errors to ``QUARANTINE``, and valid typed lines to ``ACCEPTED``."""
    is_valid = F.col("faults") == ""
    validated = materialize(
        validate_lines(archive).withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        )
    )
    warehouse.store_all(
        {
            QUARANTINE: validated.where(~is_valid)
            .select(QUARANTINE.columns)
            .hint("rebalance"),
            ACCEPTED: validated.where(is_valid).select(ACCEPTED.columns),
        }
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact distinct count, min, max and mode (the smallest value on ties).

    Each column is scanned and aggregated separately in its native type; only the results are cast to strings.
    """
    return union_all(_profile_column(df, column) for column in columns)


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    def to_string(value: Column) -> Column:
        return (
            format_utc(value)
            if df.schema[column].dataType == TimestampType()
            else value.cast("string")
        )

    has_value = all_not_null("value")
    most_frequent = F.min(
        F.when(has_value, F.struct(-F.col("count"), "value", "count"))
    )
    value_counts = df.groupBy(F.col(column).alias("value")).count()
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        total("count").alias("row_count"),
        total("count", where=~has_value).alias("null_count"),
        F.count("value").alias("distinct_count"),
        to_string(F.min("value")).alias("min_value"),
        to_string(F.max("value")).alias("max_value"),
        to_string(most_frequent["value"]).alias("top_value"),
        F.coalesce(most_frequent["count"], F.lit(0)).alias("top_count"),
    )


def find_conflicting_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices with an inconsistent day, customer or country, listing those fields in ``conflicts``.

    Null counts as a distinct value because reports group it separately.
    """

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    fields = {
        "day": utc_day("invoice_date"),
        "customer_id": F.col("customer_id"),
        "country": F.col("country"),
    }
    conflicts = F.concat_ws(
        ",", *[F.when(has_conflict(value), name) for name, value in fields.items()]
    )
    revenue = to_cents(total(line_revenue()))
    return (
        lines.where(all_not_null("invoice"))
        .groupBy("invoice")
        .agg(
            conflicts.alias("conflicts"),
            F.count("*").alias("lines"),
            revenue.alias("total_revenue"),
        )
        .where(F.col("conflicts") != "")
    )


def find_duplicates(lines: DataFrame) -> DataFrame:
    """Lines that were loaded more than once, and the revenue that the extra copies add to the marts.

    Hashes are counted first, so that only the few lines whose hash repeats are grouped by their full values.
    """
    hashed = lines.withColumn("hash", F.xxhash64(*LINE_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    candidates = lookup_join(hashed, duplicate_hashes, ["hash"], "semi")
    line_counts = candidates.groupBy(*LINE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_distinct("ingestion_time").alias("deliveries"),
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
    )
    excess_revenue = F.coalesce(
        F.when(is_sale(), (F.col("copies") - 1) * line_revenue()), F.lit(0)
    )
    return line_counts.where(F.col("copies") > 1).withColumn(
        "excess_revenue", excess_revenue.cast(AMOUNT_TYPE)
    )


def median_prices(priced_lines: DataFrame) -> DataFrame:
    """Return the exact lower median (``median_price``) and line count (``product_lines``) for each stock code.

    The median is derived from counts per price to avoid sorting the lines of high-volume products.
    """
    price_counts = materialize(priced_lines.groupBy("stock_code", "price").count())
    count = F.col("count")
    below = F.col("below")
    above = F.col("above")
    window = (
        SkewAwareWindow.of(price_counts, ["stock_code"], ["price"])
        .with_sum_before("below", count)
        .with_sum_after("above", count)
    )
    return (
        window.rows()
        .where((below < count + above) & (below + count >= above))
        .select(
            "stock_code",
            F.col("price").alias("median_price"),
            (below + count + above).alias("product_lines"),
        )
    )


def find_price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below their product's median."""
    priced_lines = sales(lines, "stock_code").where(F.col("price") > 0)
    priced_lines = priced_lines.select(
        "invoice", "stock_code", "invoice_date", "quantity", "price"
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    with_median = lookup_join(
        priced_lines, materialize(median_prices(priced_lines)), ["stock_code"], "inner"
    )
    return with_median.withColumn("direction", direction).where(
        all_not_null("direction")
    )
