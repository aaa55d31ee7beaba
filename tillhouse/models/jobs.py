"""Job entry points for the models. Predictions are returned alongside the actual outcomes after the cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.lines import sales
from tillhouse.functions.money import to_cents
from tillhouse.models import (
    anomalies,
    churn,
    clusters,
    features,
    forecast,
    recommendations,
    value,
)
from tillhouse.plans.workspace import create_empty_warehouse
from tillhouse.session import materialize, new_work_folder
from tillhouse.sources.inputs import read_lines


def rfm_clusters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment customers by clustering on recency, frequency and spend instead of using fixed rules."""
    customers = materialize(clusters.get_paying_customers(read_lines(spark, data_dir)))
    model_path = new_work_folder(spark, "clusters")
    clusters.train(customers, model_path, count)
    return clusters.assign_clusters(customers, model_path)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2020, 11, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict which customers will make no purchase in the ``horizon_days`` starting at ``cutoff``."""
    daily_revenue = features.purchase_days(read_lines(spark, data_dir))
    model_path = new_work_folder(spark, "churn")
    churn.train(
        features.build_training_examples(daily_revenue, cutoff, horizon_days),
        model_path,
    )
    scored = churn.score(
        features.build_customer_features(daily_revenue, cutoff, horizon_days),
        model_path,
    )
    return scored.select("customer_id", "churned", "churn_probability")


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2020, 11, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's spend in the ``horizon_days`` starting at ``cutoff``."""
    daily_revenue = features.purchase_days(read_lines(spark, data_dir))
    model_path = new_work_folder(spark, "value")
    value.train(
        features.build_training_examples(daily_revenue, cutoff, horizon_days),
        model_path,
        horizon_days,
    )
    scored = value.score(
        features.build_customer_features(daily_revenue, cutoff, horizon_days),
        model_path,
    )
    return scored.select(
        "customer_id",
        to_cents("future_revenue").alias("actual_revenue"),
        "predicted_revenue",
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2020, 11, 1),
    count: int = 10,
) -> DataFrame:
    """Save recommendations per customer, excluding past purchases and best sellers, and flag those bought later."""
    sales_lines = sales(
        read_lines(spark, data_dir), "customer_id", "stock_code", "invoice_date"
    )
    is_history = F.col("invoice_date") < timestamp_literal(cutoff)
    recommended = recommendations.recommend(sales_lines.where(is_history), count)
    stored = create_empty_warehouse(spark).store(
        recommendations.RECOMMENDATIONS, recommended
    )
    future_purchases = (
        sales_lines.where(~is_history).select("customer_id", "stock_code").distinct()
    )
    flagged = stored.join(
        future_purchases.withColumn("bought_later", F.lit(True)),
        future_purchases.columns,
        "left",
    )
    return flagged.select(*stored.columns, "bought_later").fillna(
        {"bought_later": False}
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2020, 10, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each country's daily revenue for the ``horizon_days`` starting at ``cutoff``."""
    daily_revenue = forecast.aggregate_daily_revenue(read_lines(spark, data_dir))
    actuals = daily_revenue.withColumnRenamed("day", "forecast_day")
    joined = forecast.forecast_daily_revenue(daily_revenue, cutoff, horizon_days).join(
        actuals, ["country", "forecast_day"], "left"
    )
    actual_revenue = to_cents(F.zeroifnull("revenue")).alias("actual_revenue")
    return joined.select("country", "forecast_day", actual_revenue, "predicted_revenue")


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, review_above: float = 4.0
) -> DataFrame:
    """Score each sales invoice by its deviation from the customer's other orders, and flag outliers for review."""
    return anomalies.score_invoices(read_lines(spark, data_dir), review_above)
