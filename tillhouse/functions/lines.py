"""Expressions and filters for classifying invoice lines as sales or cancellations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import line_revenue

# Invoice numbers with this case-sensitive prefix cancel an earlier sale.
CANCELLATION_PREFIX = "C"


def is_cancellation() -> Column:
    """Return a predicate matching cancellation lines. Evaluates to null if ``invoice`` is null."""
    return F.col("invoice").startswith(CANCELLATION_PREFIX)


def is_sale() -> Column:
    """Return a predicate matching revenue lines. A null ``invoice`` yields null, so filters drop those rows too."""
    return ~is_cancellation()


def delay_days() -> Column:
    """Return the number of days from a line's invoice date to its ingestion date."""
    return F.datediff(utc_day("ingestion_time"), utc_day("invoice_date"))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it pushes down to the Parquet scan."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def sales(lines_df: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to sales lines with no nulls in ``required_columns``, and add ``day`` and ``revenue``.

    Cancellations are dropped, not netted. Duplicate lines, negative quantities and zero prices are kept.
    """
    return lines_df.where(is_sale() & all_not_null(*required_columns)).withColumns(
        {"day": utc_day("invoice_date"), "revenue": line_revenue()}
    )
