"""Bounded sampling of labelled documents for training the quality models."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join


def fetch_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[DataFrame], DataFrame],
    max_rows: int,
) -> pa.Table:
    """Collect up to ``max_rows`` examples with their ``label``, sampled and ordered by hash regardless of partitioning.

    ``docs`` has (id, text) rows and ``labels`` has (id, label) rows. Labels other than 0 and 1, and labels with no
    matching document, are ignored. ``featurize`` derives bounded-size feature columns from ``text`` on the
    executors; the text itself is not collected to the driver.
    """
    docs = docs.toDF("id", "text")
    labels = labels.toDF("id", "label").withColumn(
        "label", F.col("label").cast("double")
    )
    valid_labels = lookup_join(
        labels.where(F.col("label").isin(0, 1)).distinct(),
        docs.select("id").distinct(),
        ["id"],
        "semi",
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "label").limit(max_rows)
    examples = docs.join(F.broadcast(sampled_labels), "id").withColumn(
        "lot", F.xxhash64("id", "text", "label")
    )
    return (
        featurize(examples).drop("id", "text").orderBy("lot").limit(max_rows).toArrow()
    )
