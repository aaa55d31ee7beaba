"""Invoice-level summaries and cancellation-to-sale matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.lines import is_cancellation, all_not_null, sales
from tillhouse.functions.money import line_revenue, to_cents
from tillhouse.operators.joins import prefilter, union_all
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.session import materialize


def invoice_summaries(lines: DataFrame) -> DataFrame:
    """Return one row per invoice, including cancellations. Conflicting header values resolve to the minimum."""
    invoices = lines.where(all_not_null("invoice")).groupBy("invoice")
    return invoices.agg(
        is_cancellation().alias("is_cancellation"),
        *[
            F.min(column).alias(column)
            for column in ("invoice_date", "customer_id", "country")
        ],
        F.count("*").alias("lines"),
        F.count_distinct("stock_code").alias("products"),
        F.sum("quantity").alias("units"),
        to_cents(F.sum(line_revenue())).alias("total_revenue"),
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the customer's latest sale of that product, if any.

    Timestamp ties are broken by largest invoice, then largest quantity. Sales and cancellations are unioned and
    ordered per customer and product, which avoids comparing each cancellation with every sale.
    """
    keys = ["customer_id", "stock_code"]
    columns = ["invoice", "stock_code", "customer_id", "invoice_date", "quantity"]
    is_matchable = all_not_null(*keys, "invoice_date")
    cancellations = materialize(lines.where(is_cancellation()).select(columns))
    candidate_sales = prefilter(
        sales(lines).where(F.col("quantity") > 0).select(columns),
        cancellations.select(keys).distinct(),
    )

    events = (
        candidate_sales.unionByName(cancellations)
        .where(is_matchable)
        .withColumn("cancels", is_cancellation())
    )
    matched = (
        SkewAwareWindow.of(
            events, keys, ["invoice_date", "cancels", "invoice", "quantity"]
        )
        .with_previous(
            "sale",
            F.when(~F.col("cancels"), F.struct("invoice", "invoice_date", "quantity")),
        )
        .rows()
        .where("cancels")
    )
    return union_all([matched, cancellations.where(~is_matchable)]).select(
        *columns,
        F.col("sale.invoice").alias("sale_invoice"),
        F.col("sale.invoice_date").alias("sale_date"),
        F.col("sale.quantity").alias("sale_quantity"),
        F.datediff(utc_day("invoice_date"), utc_day("sale.invoice_date")).alias(
            "days_between"
        ),
    )
