"""Detect invoices that deviate from a customer's other orders and flag them as possible errors or fraud."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.lines import all_not_null, sales
from tillhouse.functions.money import to_cents, total
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# All features are log-scaled, so a difference of 0.7 is roughly a factor of two.
ANOMALY_FEATURES = ("order_value", "order_lines", "largest_quantity", "price_deviation")

# Weight of the population prior in each customer's baseline, as a number of orders.
_PRIOR_ORDERS = 5
# Floor on the standard deviation: differences of about 20% are normal even for very consistent customers.
_MIN_STDDEV = 0.2


def score_invoices(lines: DataFrame, review_above: float = 4.0) -> DataFrame:
    """Return each sales invoice with its ``anomaly_score``, top-scoring feature as ``reason``, and ``needs_review``.

    The score is the maximum absolute z-score across features, relative to the customer's other invoices. The
    baseline is leave-one-out so that a large outlier cannot mask itself. New and anonymous customers are compared
    with the overall population.
    """
    invoices = materialize(_build_invoice_features(lines))
    [global_stats] = invoices.agg(*_moment_aggregates()).collect()
    customer_stats = materialize(
        invoices.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(*_moment_aggregates())
    )
    top_feature = F.greatest(
        *[
            F.struct(
                F.abs(_z_score(feature, global_stats)).alias("score"),
                F.lit(feature).alias("trait"),
            )
            for feature in ANOMALY_FEATURES
        ]
    )
    scored = lookup_join(invoices, customer_stats, ["customer_id"]).withColumn(
        "strangest", top_feature
    )
    return scored.select(
        *invoices.drop(*ANOMALY_FEATURES).columns,
        F.col("strangest.score").alias("anomaly_score"),
        F.col("strangest.trait").alias("reason"),
        (F.col("strangest.score") > review_above).alias("needs_review"),
    )


def _build_invoice_features(lines: DataFrame) -> DataFrame:
    sales_lines = sales(lines).select(
        "invoice",
        "customer_id",
        "invoice_date",
        "stock_code",
        "quantity",
        "revenue",
        "price",
    )
    sales_lines = sales_lines.withColumn("log_price", F.ln("price")).drop("price")
    avg_log_prices = (
        sales_lines.where(all_not_null("stock_code"))
        .groupBy("stock_code")
        .agg(F.avg("log_price").alias("usual_log_price"))
    )
    invoices = lookup_join(
        sales_lines, materialize(avg_log_prices), ["stock_code"]
    ).groupBy("invoice")
    return invoices.agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.count("*").alias("lines"),
        to_cents(total("revenue")).alias("total_revenue"),
        F.log1p(total(F.abs("revenue"))).alias("order_value"),
        F.ln(F.count("*")).alias("order_lines"),
        F.zeroifnull(F.log1p(F.max(F.abs(F.col("quantity").cast("double"))))).alias(
            "largest_quantity"
        ),
        F.zeroifnull(F.max(F.abs(F.col("log_price") - F.col("usual_log_price")))).alias(
            "price_deviation"
        ),
    )


def _moment_aggregates() -> list[Column]:
    sums = [total(feature).alias(f"sum_{feature}") for feature in ANOMALY_FEATURES]
    sums_of_squares = [
        total(F.col(feature) ** 2).alias(f"squares_{feature}")
        for feature in ANOMALY_FEATURES
    ]
    return [F.count("*").alias("orders"), *sums, *sums_of_squares]


def _z_score(feature: str, global_stats: Row) -> Column:
    """Return the feature's z-score against the customer's other orders, smoothed with the population prior."""
    value = F.col(feature)
    prior_weight = _PRIOR_ORDERS / max(global_stats["orders"], 1)
    effective_count = F.zeroifnull(F.col("orders") - 1) + _PRIOR_ORDERS

    def smoothed_mean(sum_col: str, current_value: Column) -> Column:
        return (
            F.zeroifnull(F.col(sum_col) - current_value)
            + prior_weight * global_stats[sum_col]
        ) / effective_count

    mean = smoothed_mean(f"sum_{feature}", value)
    variance = smoothed_mean(f"squares_{feature}", value**2) - mean**2
    return (value - mean) / F.sqrt(variance + _MIN_STDDEV**2)
