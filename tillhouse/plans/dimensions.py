"""Extract the members of the four dimensions from invoice lines and upsert them into SCD2 tables.

Members are extracted from all lines, so a customer or product that only appears in a cancellation has no fact rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, utc_day
from tillhouse.functions.lines import all_not_null
from tillhouse.operators import history
from tillhouse.operators.history import Scd2Columns
from tillhouse.operators.ranking import first_per_group
from tillhouse.plans import tables
from tillhouse.plans.warehouse import Warehouse, load_tag
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.stored import UnreadableTableError

# Default for products with no description in their latest batch.
UNKNOWN_DESCRIPTION = "Unknown"


@dataclass(frozen=True)
class Dimension:
    """A dimension's table spec, SCD2 columns, and the function that extracts one row per member from invoice lines."""

    name: str
    table: TableSpec
    shape: Scd2Columns
    members: Callable[[DataFrame], DataFrame]


def customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer with the latest country."""
    return _get_latest_attribute(lines, "customer_id", "country").withColumnRenamed(
        "country", "country_name"
    )


def products(lines: DataFrame) -> DataFrame:
    """Return one row per stock code with the latest description."""
    return _get_latest_attribute(lines, "stock_code", "description").fillna(
        {"description": UNKNOWN_DESCRIPTION}
    )


def countries(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null countries of sale."""
    return (
        lines.where(all_not_null("country"))
        .select(F.col("country").alias("country_name"))
        .distinct()
    )


def dates(lines: DataFrame) -> DataFrame:
    """Return distinct invoice days with calendar attributes. Null dates yield one null row; gaps are not filled."""
    return (
        lines.select(utc_day("invoice_date").alias("date"))
        .distinct()
        .withColumns(calendar_attributes("date"))
    )


def get_attributes_per_delivery(
    lines: DataFrame, natural_key: str, attribute: str
) -> DataFrame:
    """Return the latest non-null attribute per natural key and batch, effective from the batch's ingestion time."""
    order_by = [F.desc_nulls_last("invoice_date"), attribute]
    latest = first_per_group(
        lines.where(all_not_null(natural_key, attribute)),
        [natural_key, "ingestion_time"],
        order_by,
    )
    return latest.select(
        natural_key, attribute, F.col("ingestion_time").alias("start_date")
    )


def _get_latest_attribute(
    lines: DataFrame, natural_key: str, attribute: str
) -> DataFrame:
    """Return each key's attribute from its latest batch. Prefer non-null, then latest invoice, then smallest value."""
    order_by = [
        F.desc("ingestion_time"),
        F.isnull(attribute),
        F.desc_nulls_last("invoice_date"),
        attribute,
    ]
    return first_per_group(
        lines.where(all_not_null(natural_key)), [natural_key], order_by
    ).select(natural_key, attribute)


_CALENDAR_PARTS = ("year", "month", "day", "day_of_week", "week_of_year", "quarter")

CUSTOMER = Dimension(
    "customer",
    tables.DIM_CUSTOMER,
    Scd2Columns("customer_key", "customer_id", ("country_name",)),
    customers,
)
PRODUCT = Dimension(
    "product",
    tables.DIM_PRODUCT,
    Scd2Columns("product_key", "stock_code", ("description",)),
    products,
)
COUNTRY = Dimension(
    "country", tables.DIM_COUNTRY, Scd2Columns("country_key", "country_name"), countries
)
DATE = Dimension(
    "date", tables.DIM_DATE, Scd2Columns("date_key", "date", _CALENDAR_PARTS), dates
)
DIMENSIONS = (CUSTOMER, PRODUCT, COUNTRY, DATE)


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame, load_time: datetime
) -> None:
    """Create the dimension from ``lines``, or upsert into its SCD2 history. Rerunning a load is a no-op."""
    table = warehouse.table(dimension.table)
    tag = load_tag(load_time)
    scd2_columns = dimension.shape
    if table.has_load(tag):
        return
    members = dimension.members(lines)
    existing_versions = read_history(warehouse, dimension)
    if table.exists():
        tracked_columns = (
            scd2_columns.attributes if warehouse.settings.changed_only else None
        )
        table.replace(
            history.upsert_history(
                existing_versions, members, scd2_columns, load_time, tracked_columns
            ),
            tag,
        )
    else:
        table.replace(history.open_versions(members, scd2_columns, load_time), tag)


def read_history(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read the dimension's history (empty before the first load). Raise if it is missing but the fact table exists."""
    table = warehouse.table(dimension.table)
    if not table.exists() and warehouse.table(tables.FACT).exists():
        raise UnreadableTableError(
            f"There is a fact, but no {table.spec.name} in {table.path}; keys must not start over."
        )
    return table.read_or_empty()
