"""Customer segmentation using k-means on standardized, log-transformed recency, frequency and spend (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import sales
from tillhouse.functions.money import to_cents
from tillhouse.plans import rfm

_METRICS = ("recency", "frequency", "monetary")


def get_paying_customers(lines: DataFrame) -> DataFrame:
    """Return RFM metrics for customers with positive spend; the log transform is undefined for the rest."""
    customers = rfm.compute_rfm_metrics(
        sales(lines, "customer_id", "invoice_date")
    ).withColumn("monetary", to_cents("monetary"))
    return customers.where(F.col("monetary") > 0).select("customer_id", *_METRICS)


def train(customers: DataFrame, path: str, clusters: int = 5) -> None:
    """Fit the scaler and k-means pipeline and save it to a new ``path``.

    K-means requires at least two distinct points. With fewer, the model falls back to a single cluster.
    """
    if len(customers.select(*_METRICS).distinct().take(2)) < 2:
        stages = [SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")]
    else:
        stages = [
            StandardScaler(inputCol="logarithms", outputCol="point", withMean=True),
            KMeans(
                featuresCol="point",
                predictionCol="cluster",
                k=clusters,
                seed=1,
                maxIter=50,
                tol=0.005,
            ),
        ]
    Pipeline(stages=stages).fit(_with_log_features(customers)).save(path)


def assign_clusters(customers: DataFrame, path: str) -> DataFrame:
    """Assign each customer to the saved model's nearest ``cluster``, including customers not seen in training."""
    return (
        PipelineModel.load(path)
        .transform(_with_log_features(customers))
        .select(*customers.columns, "cluster")
    )


def _with_log_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.ln, _METRICS)))
    )
