"""Turn raw documents into packed training sequences: quality filtering, deduplication and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. The quality models are trained
on that directory's ``documents`` and ``labels`` tables, which still contain the negative examples that earlier stages
filtered out. Every stage except the last preserves its input columns, regardless of their names. All stages accept
empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.jobs import (
    train_quality_classifier,
    train_quality_rules,
    build_packing_manifest,
    read_table,
)
from tillhouse.llm.repeats import RepeatFinder
from tillhouse.session import new_work_folder
from tillhouse.sources.files import ManagedFolders


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or very short text."""
    return _filter_and_unwrap(
        train_quality_rules(spark, sf_dir).apply(_wrap_rows(docs)), F.col("kept")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _filter_and_unwrap(
        train_quality_classifier(spark, sf_dir).apply(_wrap_rows(docs)),
        F.col("predicted") == 1,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact or near duplicates."""
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 100 bytes or more. Drop documents that become empty."""
    deduped_df = RepeatFinder().remove(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    deduped_df = deduped_df.where(
        (F.size("removed") == 0) | (F.length("kept_bytes") > 0)
    )
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return deduped_df.select(
        [
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document piece to an offset in a 2048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage and read back as the next stage's input. Intermediate output is
    deleted once the next stage has finished.
    """
    docs = read_table(spark, sf_dir, "documents")
    managed_folders = ManagedFolders(spark)
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = managed_folders.make(new_work_folder(spark, name))
        result_df.write.mode("append").parquet(output_dir)
        if previous_dir:
            managed_folders.remove(previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
        previous_dir = output_dir
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so that operator output cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def _filter_and_unwrap(wrapped_df: DataFrame, condition: Column) -> DataFrame:
    return wrapped_df.where(condition).select("row.*")
