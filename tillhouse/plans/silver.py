"""Silver layer: a star schema with SCD2 dimensions and a fact table rebuilt from the invoice lines."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import start_of_day, utc_day
from tillhouse.functions.lines import sales
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.history import get_current_keys
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.operators.ranking import RowNumbering, first_per_group
from tillhouse.plans.dimensions import (
    COUNTRY,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    PRODUCT,
    Dimension,
    load_dimension,
)
from tillhouse.plans.tables import FACT, INVOICE_DAY, SILVER
from tillhouse.plans.warehouse import Warehouse, load_tag
from tillhouse.session import run_concurrently, materialize

_FACT_ORDER = (
    "invoice",
    *(dimension.shape.member for dimension in DIMENSIONS),
    "quantity",
    "price",
)


class IncompleteLoadError(RuntimeError):
    """Raised when a load has updated some dimensions but has not yet rebuilt the fact table that references them."""


class Star(NamedTuple):
    """The five silver tables, with all versions of each dimension."""

    customers: DataFrame
    products: DataFrame
    countries: DataFrame
    dates: DataFrame
    fact: DataFrame

    def across_versions(self) -> "Star":
        """Return the star with every version marked current, so the marts can join fact rows with historical keys.

        All versions of a product use its latest description, so a renamed product is not split across groups.
        """
        latest = first_per_group(
            self.products, ["stock_code"], [F.desc("is_current"), F.desc("product_key")]
        )
        descriptions = materialize(latest.select("stock_code", "description"))
        products = lookup_join(
            self.products.drop("description"), descriptions, ["stock_code"]
        )
        dim_dfs = self.customers, products, self.countries, self.dates
        return Star(
            *(versions.withColumn("is_current", F.lit(True)) for versions in dim_dfs),
            self.fact,
        )


def read_star(warehouse: Warehouse) -> Star:
    """Read the star schema. Raise if a load is incomplete, as the fact table would reference closed versions."""
    latest_tags = {spec: warehouse.last_load(spec) for spec in SILVER}
    ahead_of_fact = [
        spec.name for spec in SILVER if latest_tags[spec] > latest_tags[FACT]
    ]
    if ahead_of_fact:
        raise IncompleteLoadError(
            f"The load {max(latest_tags.values())} has reached {ahead_of_fact} but not the fact; finish it first."
        )
    return Star(*map(warehouse.read, SILVER))


def build_transactions(
    lines: DataFrame, dim_dfs: Sequence[DataFrame], first_key: int = 1
) -> DataFrame:
    """Build one fact row per sales line, numbered from ``first_key`` in order of invoice, then the other columns.

    ``dim_dfs`` holds the four dimensions in ``DIMENSIONS`` order. Each natural key resolves to the surrogate key
    of its current version, or to null if the natural key is null or unmatched.
    """
    sales_df = _select_sales(lines)
    return _build_fact_rows(
        sales_df, dim_dfs, RowNumbering.measure(sales_df, _FACT_ORDER), first_key
    )


def for_each_dimension(
    lines: DataFrame, action: Callable[[Dimension, DataFrame], None]
) -> None:
    """Call ``action`` concurrently for each dimension, passing source rows that contain all of its members.

    The country and date dimensions have low cardinality, so they share one scan.
    """
    country_dates = lines.select(
        "country", start_of_day(utc_day("invoice_date")).alias("invoice_date")
    ).distinct()

    def process_group(group: Sequence[Dimension]) -> None:
        source = materialize(country_dates) if COUNTRY in group else lines
        run_concurrently(
            lines.sparkSession, lambda dimension: action(dimension, source), group
        )

    run_concurrently(
        lines.sparkSession, process_group, [[CUSTOMER], [PRODUCT], [COUNTRY, DATE]]
    )


def load_dimensions(
    warehouse: Warehouse, lines: DataFrame, load_time: datetime
) -> None:
    """Merge ``lines`` into the four dimensions concurrently."""
    for_each_dimension(
        lines,
        lambda dimension, source: load_dimension(
            warehouse, dimension, source, load_time
        ),
    )


def load_star(warehouse: Warehouse, lines: DataFrame, load_time: datetime) -> None:
    """Upsert the dimensions, then rebuild the fact table from ``lines``. A retry skips tables already written.

    The fact sort order does not depend on surrogate keys, so row numbering is prepared while the dimensions load.
    """
    fact = warehouse.table(FACT)
    tag = load_tag(load_time)
    sales_df = _select_sales(lines)
    if fact.has_load(tag):
        return
    tasks = partial(load_dimensions, warehouse, lines, load_time), partial(
        RowNumbering.measure, sales_df, _FACT_ORDER
    )
    _, numbering = run_concurrently(warehouse.spark, call, tasks)
    fact.replace(
        _build_fact_rows(
            sales_df,
            [warehouse.read(dimension.table) for dimension in DIMENSIONS],
            numbering,
        ),
        tag,
    )


def load_silver(warehouse: Warehouse, lines: DataFrame, load_time: datetime) -> None:
    """Upsert the dimensions and rebuild the fact table, then publish once all five tables are written."""
    load_star(warehouse, lines, load_time)
    warehouse.publish(*SILVER)


def _select_sales(lines: DataFrame) -> DataFrame:
    """Select the sales lines, renaming the natural key columns to match the dimensions."""
    return sales(lines).select(
        "invoice",
        "quantity",
        "price",
        "customer_id",
        "stock_code",
        F.col("country").alias("country_name"),
        F.col("day").alias("date"),
        F.col("revenue").cast(AMOUNT_TYPE),
    )


def _build_fact_rows(
    sales_df: DataFrame,
    dim_dfs: Sequence[DataFrame],
    numbering: RowNumbering,
    first_key: int = 1,
) -> DataFrame:
    lookups = {
        d.shape.member: get_current_keys(versions, d.shape)
        for d, versions in zip(DIMENSIONS, dim_dfs, strict=True)
    }
    # The lookups are sized and then joined. Materialize them so each dimension is read and aggregated only once.
    lookups = dict(
        zip(
            lookups,
            run_concurrently(sales_df.sparkSession, materialize, lookups.values()),
            strict=True,
        )
    )
    numbered = numbering.apply(
        lookup_join_all(sales_df, lookups), "transaction_key", first_key
    )
    return FACT.conform(numbered.withColumn(INVOICE_DAY, F.col("date")).drop(*lookups))
