"""Standardise strings that differ only in case, padding or Unicode form to prevent duplicate dimension members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import all_not_null
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.operators.ranking import first_per_group
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import materialize
from tillhouse.sources.schemas import DELIVERED_LINE, TableSpec

STANDARD_LINES = TableSpec("standard_lines", f"{DELIVERED_LINE}, changed boolean")
REPLACED_SPELLINGS = TableSpec(
    "replaced_spellings",
    "column_name string, spelling string, standard string, lines bigint",
)

_COLUMNS = ["stock_code", "description", "country"]


def standardise(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the spelling replacements, then apply them and store and return the standardised lines."""
    mapping = warehouse.store(REPLACED_SPELLINGS, replaced_spellings(lines))

    def build_lookup(column: str) -> DataFrame:
        return (
            mapping.where(F.col("column_name") == column)
            .select("spelling", "standard")
            .toDF(column, f"_{column}")
        )

    joined = lookup_join_all(
        lines, {column: build_lookup(column) for column in _COLUMNS}
    )
    updates = {column: F.coalesce(f"_{column}", column) for column in _COLUMNS}
    changed = F.coalesce(*(f"_{column}" for column in _COLUMNS)).isNotNull()
    return warehouse.store(
        STANDARD_LINES,
        joined.withColumns({**updates, "changed": changed})[STANDARD_LINES.columns],
    )


def replaced_spellings(lines: DataFrame) -> DataFrame:
    """Map each non-standard spelling to its ``standard``: the most frequent variant, or the smallest on ties.

    Lines are aggregated by spelling first, so the expensive normalisation runs once per distinct spelling.
    """
    unpivoted = lines.unpivot([], _COLUMNS, "column_name", "spelling").where(
        all_not_null("spelling")
    )
    counts = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("lines")
    )
    counts = materialize(counts.withColumn("folded", _normalize_text("spelling")))
    keys = ["column_name", "folded"]
    most_frequent = first_per_group(counts, keys, [F.desc("lines"), "spelling"])
    joined = lookup_join(
        counts,
        materialize(most_frequent.select(*keys, F.col("spelling").alias("standard"))),
        keys,
        "inner",
    )
    return joined.where(F.col("spelling") != F.col("standard")).drop("folded")


def _normalize_text(column: str) -> Column:
    """Trim, lowercase and NFC-normalise a column. Spark has no NFC function, so this calls its bundled ICU library."""
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.lower(F.trim(column)),
        F.lit(False),
    )
