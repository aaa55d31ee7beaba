"""Monetary expressions. Amounts use decimals for exact sums and are rounded only once, for presentation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
EXACT_SUM_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(18,2)"


def line_revenue() -> Column:
    """Return ``quantity * price``, or null if either is null."""
    return F.col("quantity") * F.col("price")


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``, returning 0 instead of null if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def to_cents(amount: Column | str) -> Column:
    """Round half-up to two decimal places."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
