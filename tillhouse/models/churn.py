"""Predict customer churn with a logistic regression on purchase recency, frequency and spend per visit."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillhouse.models.features import VISIT_FEATURES, to_log_vector, labelled

_FEATURES = (*VISIT_FEATURES, "spend_per_visit")


def train(examples: DataFrame, path: str) -> None:
    """Fit on rows from :func:`tillhouse.models.features.build_customer_features` and save to a new ``path``."""
    LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        labelled(examples, _FEATURES, "churned")
    ).save(path)


def score(customers: DataFrame, path: str) -> DataFrame:
    """Add a ``churn_probability`` column using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        customers.select("*", to_log_vector(_FEATURES))
    )
    return scored.select(
        *customers.columns, vector_to_array("probability")[1].alias("churn_probability")
    )
