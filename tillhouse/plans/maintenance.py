"""SCD2 dimension maintenance and point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day, truncate_to_month
from tillhouse.functions.lines import all_not_null
from tillhouse.functions.money import to_cents
from tillhouse.operators import history
from tillhouse.operators.history import Scd2Columns
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.tables import FACT, INVOICE_DAY
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize


def compact_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Merge redundant dimension versions and remap the fact table's foreign keys to the surviving versions.

    The fact table is written first: surviving keys also exist in the old dimension, so a failure between the
    writes breaks no joins. Returns the compacted dimension with ``versions`` and ``fact_rows`` counts per row.
    """
    key_col = dimension.shape.key
    compacted, key_mapping = history.compact_history(
        warehouse.read(dimension.table), dimension.shape
    )
    fact = warehouse.store(
        FACT, history.remap_foreign_keys(warehouse.read(FACT), {key_col: key_mapping})
    )
    compacted = materialize(compacted)
    warehouse.table(dimension.table).replace(compacted.drop("versions"))
    return with_fact_rows(compacted, fact, key_col)


def repair_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Fix gaps, overlaps and extra open versions in the stored dimension and return it with a ``repaired`` flag."""
    table = warehouse.table(dimension.table)
    repaired = materialize(history.repair_history(table.read(), dimension.shape))
    table.replace(repaired.drop("repaired"))
    return repaired


def repair_fact_keys(warehouse: Warehouse) -> DataFrame:
    """Remap foreign keys from closed to current dimension versions, then write and return the fact table.

    The marts only join current versions, so revenue on closed keys gets a null product, country or month.
    The dimensions are repaired first, so every member has exactly one current version and no closed key remains.
    """

    def repair_and_map_keys(dimension: Dimension) -> tuple[str, DataFrame]:
        repaired = repair_dimension(warehouse, dimension)
        return dimension.shape.key, materialize(
            history.get_surviving_keys(repaired, dimension.shape)
        )

    key_mappings = dict(
        run_concurrently(warehouse.spark, repair_and_map_keys, DIMENSIONS)
    )
    return warehouse.store(
        FACT, history.remap_foreign_keys(warehouse.read(FACT), key_mappings)
    )


def with_fact_rows(versions: DataFrame, fact: DataFrame, key_col: str) -> DataFrame:
    """Add ``fact_rows``, the number of fact rows that reference each dimension version."""
    fact_counts = fact.groupBy(key_col).agg(F.count("*").alias("fact_rows"))
    return versions.join(fact_counts, key_col, "left").fillna({"fact_rows": 0})


def snapshot_diff(
    versions: DataFrame,
    scd_columns: Scd2Columns,
    old_time: datetime,
    new_time: datetime,
) -> DataFrame:
    """Compare two point-in-time snapshots. Each member's ``status`` is added, removed, same or changed."""

    def get_snapshot(prefix: str, as_of: datetime) -> DataFrame:
        return history.get_versions_as_of(versions, scd_columns, as_of).select(
            scd_columns.member,
            F.col(scd_columns.key).alias(f"{prefix}_key"),
            *[F.col(name).alias(f"{prefix}_{name}") for name in scd_columns.attributes],
        )

    is_same = F.lit(True)
    for name in scd_columns.attributes:
        is_same &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    status = (
        F.when(F.isnull("old_key"), "added")
        .when(F.isnull("new_key"), "removed")
        .when(is_same, "same")
    )
    joined = get_snapshot("old", old_time).join(
        get_snapshot("new", new_time), scd_columns.member, "full"
    )
    return joined.withColumn("status", status.otherwise("changed"))


def revenue_by_home_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by each customer's country as of the start of the day of the sale.

    Only start dates are used, so gaps and overlaps never drop or duplicate a sale. Undated sales and sales that
    predate a customer's first version use that first version. The as-of join unions daily sales and versions
    and applies a window per customer, which avoids joining every sale to every version.
    """
    daily_sales = materialize(
        fact.groupBy("customer_key", INVOICE_DAY)
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
        .join(customers.select("customer_key", "customer_id"), "customer_key", "left")
        .withColumns(
            {
                "time": start_of_day(INVOICE_DAY),
                "month_start": truncate_to_month(INVOICE_DAY),
            }
        )
        .drop("customer_key", INVOICE_DAY)
    )
    versions = customers.select(
        "customer_id",
        F.col("start_date").alias("time"),
        "customer_key",
        F.struct("country_name").alias("home"),
    )
    events = daily_sales.unionByName(versions, allowMissingColumns=True).withColumn(
        "is_sale", all_not_null("lines")
    )
    enriched_sales = (
        SkewAwareWindow.of(events, ["customer_id"], ["time", "is_sale", "customer_key"])
        .with_previous("home_before", F.col("home"))
        .with_next("home_after", F.col("home"))
        .rows()
        .where("is_sale")
    )
    home_country = F.coalesce("home_before", "home_after")["country_name"].alias(
        "home_country"
    )
    return enriched_sales.groupBy("month_start", home_country).agg(
        F.sum("lines").alias("lines"), to_cents(F.sum("revenue")).alias("total_revenue")
    )
