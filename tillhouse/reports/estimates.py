"""Approximate dashboard metrics from fixed-size sketches, for when exact aggregation would shuffle too much data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.lines import sales
from tillhouse.functions.money import to_cents, total
from tillhouse.plans import rfm

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 16 KiB per group.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The error in a product's line count is at most this factor times (total lines / counters).
_COUNT_ERROR = 3.5
# Maximum number of counters that Spark's top-k sketch supports.
_MAX_COUNTERS = 1_000_000
# Number of intermediate groups in the two-stage merge of per-task product sketches.
_MERGE_GROUPS = 256


def active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices by month and country, merging sketches for the subtotals."""
    grouped = sales(lines, "invoice_date").groupBy(
        truncate_to_month("day").alias("month_start"), "country"
    )
    sketches = grouped.agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_id", _DISTINCT_PRECISION).alias("customers"),
        F.hll_sketch_agg(F.xxhash64("invoice"), _DISTINCT_PRECISION).alias("invoices"),
    )
    grain = F.lit(["month_country", "month", "country", "all"])[F.grouping_id()]
    totals = sketches.cube("month_start", "country").agg(
        grain.alias("grain"),
        F.sum("lines").alias("lines"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)
            for sketch in ("customers", "invoices")
        ],
    )
    return totals.select(
        "grain", "month_start", "country", "lines", "customers", "invoices"
    )


def invoice_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice value by month, assigning each invoice to its earliest month."""
    invoices = sales(lines).groupBy("invoice")
    invoices = invoices.agg(
        truncate_to_month(F.min("day")).alias("month_start"),
        to_cents(total("revenue")).alias("value"),
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return invoices.groupBy("month_start").agg(
        F.count("*").alias("invoices"),
        *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
    )


def frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all products on more than ``min_share`` of sales lines, and none below 80% of that share.

    The sketch is sized from ``min_share``. Raises ``ValueError`` if no supported size can guarantee these bounds.
    """
    error_margin = min_share / 10
    if error_margin * _MAX_COUNTERS < _COUNT_ERROR:
        raise ValueError(
            f"A share of {min_share} is too small for a sketch; count exactly instead."
        )
    num_counters = math.ceil(_COUNT_ERROR / error_margin)
    sketches = (
        sales(lines, "stock_code")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(stock_code, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on the empty sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {num_counters})")
    top_products = F.inline(estimates).alias("stock_code", "estimated_lines")
    threshold = F.col("total_lines") * (min_share - error_margin)
    return merged.select(top_products, "total_lines").where(
        F.col("estimated_lines") > threshold
    )


def quintile_scores(lines: DataFrame) -> DataFrame:
    """Score exact RFM metrics from 1 (worst) to 5 using approximate quintile cutoffs.

    Unlike exact quintiles, this requires no sort, and equal values always get equal scores.
    """
    customers = rfm.compute_rfm_metrics(
        sales(lines, "customer_id", "invoice_date")
    ).fillna({"monetary": 0})
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary").cast("double"),
    }
    probabilities = [i / rfm.QUINTILES for i in range(1, rfm.QUINTILES)]
    [cutoffs] = customers.agg(
        *[
            F.percentile_approx(metric, probabilities, _QUANTILE_ACCURACY).alias(name)
            for name, metric in metrics.items()
        ]
    ).collect()

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name] or ()),
            F.lit(1),
        ).alias(name)

    monetary = to_cents("monetary").alias("monetary")
    return customers.select(
        "customer_id", "recency", "frequency", monetary, *map(compute_score, metrics)
    )
