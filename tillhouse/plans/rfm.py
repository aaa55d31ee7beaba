"""Recency, frequency and monetary value (RFM) metrics, quintile scores and customer segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import all_not_null
from tillhouse.functions.money import to_cents
from tillhouse.functions.segments import (
    DOCUMENTED_RULES,
    PUBLISHED_RULES,
    SegmentRule,
    segment,
)
from tillhouse.operators.joins import LookupJoin, lookup_join
from tillhouse.operators.ranking import with_ntiles
from tillhouse.session import materialize

QUINTILES = 5


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for scoring RFM metrics and assigning segments."""

    recent_scores_high: bool
    score_anonymous: bool
    rules: Sequence[SegmentRule]


# Existing behavior of the rfm_analysis mart. Recency is ranked in ascending order like the other metrics, so the
# most recent buyers score 1. All anonymous sales count as one customer.
PUBLISHED_SCORING = ScoringConfig(
    recent_scores_high=False, score_anonymous=True, rules=PUBLISHED_RULES
)
# Scoring that matches the segment names: recent buyers score 5, and anonymous sales are not scored.
DOCUMENTED_SCORING = ScoringConfig(
    recent_scores_high=True, score_anonymous=False, rules=DOCUMENTED_RULES
)


def get_purchases(
    fact: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    pre_aggregated: bool = False,
) -> DataFrame:
    """Return fact revenue with ``customer_id`` from any customer version and ``day`` from current date versions.

    Set ``pre_aggregated`` if ``fact`` is already aggregated by invoice.
    """
    days = dates.where("is_current").select("date_key", F.col("date").alias("day"))
    purchases = lookup_join(
        fact.select("customer_key", "date_key", "invoice", "revenue"),
        days,
        ["date_key"],
    ).drop("date_key")
    customer_ids = customers.select("customer_key", "customer_id")
    customer_join = LookupJoin.measure(fact, customer_ids, ["customer_key"])
    if not (customer_join.broadcast or pre_aggregated):
        # The join requires a shuffle, so aggregate by invoice first to reduce the shuffled data.
        purchases = purchases.groupBy("customer_key", "invoice", "day").agg(
            F.sum("revenue").alias("revenue")
        )
    return customer_join.join(purchases, customer_ids).select(
        "customer_id", "invoice", "day", "revenue"
    )


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute ``first_day``, ``last_day`` and the unrounded RFM metrics per ``customer_id``, including null.

    ``purchases`` needs ``customer_id``, ``invoice``, ``day`` and ``revenue``. Frequency counts invoices, not lines.
    """
    totals = purchases.groupBy("customer_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    totals = materialize(totals)
    return totals.select(
        "customer_id", "first_day", "last_day", recency(totals), "frequency", "monetary"
    )


def recency(customers: DataFrame) -> Column:
    """Return the days from each ``last_day`` to the day after the latest one in ``customers`` (at least 1)."""
    reference_date = customers.agg(F.date_add(F.max("last_day"), 1)).scalar()
    return F.datediff(reference_date, "last_day").alias("recency")


def scores(
    customers: DataFrame, recent_scores_high: bool, period: str | None = None
) -> DataFrame:
    """Score each metric from 1 to 5 in exact quintiles, breaking ties by customer ID, then round ``monetary``.

    If ``period`` is given, customers are scored separately for each date in that column.
    """
    sort_exprs = {
        "r_score": -F.col("recency") if recent_scores_high else F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metrics = customers.select(
        *([period] if period else []), "customer_id", "recency", "frequency", "monetary"
    )
    scored = with_ntiles(metrics, sort_exprs, "customer_id", QUINTILES, period)
    return scored.withColumn("monetary", to_cents("monetary"))


def segments(
    purchases: DataFrame, scoring: ScoringConfig = PUBLISHED_SCORING
) -> DataFrame:
    """Return each customer's metrics, scores and ``segment``. See :func:`compute_rfm_metrics` for the input schema."""
    customers = compute_rfm_metrics(purchases)
    if not scoring.score_anonymous:
        customers = customers.where(all_not_null("customer_id"))
    return scores(customers, scoring.recent_scores_high).withColumn(
        "segment", segment(scoring.rules)
    )
