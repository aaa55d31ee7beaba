"""Predict customer spend as the expected visit count from a Poisson regression multiplied by spend per visit.

Modeling visits rather than revenue prevents a single large account or order from dominating the fit.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.features import VISIT_FEATURES, to_log_vector, labelled

# Weight of the prior, in visits, that shrinks each customer's spend per visit toward the mean across customers.
_PRIOR_VISITS = 3


def train(examples: DataFrame, path: str, horizon_days: int) -> None:
    """Fit on rows from :func:`tillhouse.models.features.build_customer_features` and save to a new ``path``."""
    regression = GeneralizedLinearRegression(
        family="poisson", predictionCol="expected_visits", regParam=1e-3, tol=1e-3
    )
    visits_model = regression.fit(labelled(examples, VISIT_FEATURES, "future_visits"))
    [(avg_spend,)] = examples.agg(F.zeroifnull(F.avg("spend_per_visit"))).collect()
    spend_expr = (
        f"(spend + {_PRIOR_VISITS} * {avg_spend:.4f}) / (visits + {_PRIOR_VISITS})"
    )
    revenue_sql = f"SELECT *, least(expected_visits, {horizon_days}) * {spend_expr} AS predicted_revenue FROM __THIS__"
    PipelineModel([visits_model, SQLTransformer(statement=revenue_sql)]).save(path)


def score(customers: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted_revenue`` column using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(
        customers.select("*", to_log_vector(VISIT_FEATURES))
    )
    return scored.select(*customers.columns, "predicted_revenue")
