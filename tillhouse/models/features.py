"""Point-in-time customer features as of a cutoff date, with labels from the period that follows."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import sales
from tillhouse.functions.money import total
from tillhouse.session import materialize

# Recency and frequency features. A visit is a day with at least one purchase.
VISIT_FEATURES = (
    "recency",
    "tenure",
    "visits",
    "visits_30d",
    "visits_90d",
    "missed_visits",
)


def purchase_days(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by ``customer_id`` and ``day``, materialized so that ``lines`` is scanned only once."""
    grouped = sales(lines, "customer_id", "invoice_date").groupBy("customer_id", "day")
    return materialize(grouped.agg(total("revenue").alias("revenue")))


def build_customer_features(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build one row of features and labels per customer with a purchase before ``cutoff``.

    ``churned``, ``future_visits`` and ``future_revenue`` are labels covering the ``horizon_days`` starting at the
    cutoff. All other columns are features, computed only from data before the cutoff.
    """
    days_ago = F.datediff(F.lit(cutoff), "day")
    is_history = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)
    spend = F.greatest(F.col("revenue"), F.lit(0))
    customers = daily_revenue.groupBy("customer_id").agg(
        F.min(F.when(is_history, days_ago)).alias("recency"),
        F.max(F.when(is_history, days_ago)).alias("tenure"),
        F.count_if(is_history).alias("visits"),
        F.count_if(days_ago.between(1, 30)).alias("visits_30d"),
        F.count_if(days_ago.between(1, 90)).alias("visits_90d"),
        total(spend, where=is_history).cast("double").alias("spend"),
        (F.count_if(in_horizon) == 0).alias("churned"),
        F.count_if(in_horizon).alias("future_visits"),
        total("revenue", where=in_horizon).alias("future_revenue"),
    )
    # Smooth by adding 30 days to the tenure; otherwise a single purchase yesterday would imply one visit per day.
    visit_rate = F.col("visits") / (F.col("tenure") + 30)
    return customers.where(F.col("visits") > 0).withColumns(
        {
            "pace": visit_rate,
            "missed_visits": visit_rate * F.col("recency"),
            "spend_per_visit": F.col("spend") / F.col("visits"),
        }
    )


def build_training_examples(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build examples as of one horizon before ``cutoff``, the latest date whose labels are fully observed by then."""
    return build_customer_features(
        daily_revenue.where(F.col("day") < cutoff),
        cutoff - timedelta(horizon_days),
        horizon_days,
    )


def to_log_vector(feature_cols: Sequence[str]) -> Column:
    """Apply ``log1p`` to the columns and assemble them into the ``features`` vector that Spark ML expects."""
    return array_to_vector(F.array(*map(F.log1p, feature_cols))).alias("features")


def labelled(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the ``features`` and ``label`` of each example, materialized for iterative training.

    As in Laplace smoothing, two all-zero examples with labels 0 and 1 are added so that the fit is well defined
    even when the history is too short to contain different labels.
    """
    observed = examples.select(
        to_log_vector(feature_cols), F.col(label_col).cast("double").alias("label")
    )
    zero_vector = array_to_vector(F.lit([0.0] * len(feature_cols)))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, F.col("id").cast("double")
    )
    return materialize(observed.union(prior))
