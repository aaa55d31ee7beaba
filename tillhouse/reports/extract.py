"""Denormalised extract of the star schema, so dashboards can filter on any attribute without a join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.plans import rfm
from tillhouse.plans.silver import Star
from tillhouse.plans.tables import INVOICE_DAY
from tillhouse.session import materialize
from tillhouse.sources.schemas import TableSpec

SALES_EXTRACT = TableSpec(
    "sales_extract",
    "transaction_key bigint, invoice string, customer_id bigint, home_country string, segment string, "
    "stock_code string, description string, country_name string, "
    f"quantity int, price decimal(18,4), revenue decimal(18,4), {INVOICE_DAY} date",
    partition_by=INVOICE_DAY,
)


def flatten(star: Star) -> DataFrame:
    """Join each fact row to the dimension versions it references, whether current or closed.

    Known customers also get their published ``segment``; it is null for anonymous sales.
    """
    segments = rfm.segments(
        rfm.get_purchases(star.fact, star.customers, star.dates)
    ).select("customer_id", "segment")
    customers = star.customers.select(
        "customer_key", "customer_id", F.col("country_name").alias("home_country")
    )
    lookups = {
        "customer_key": lookup_join(customers, materialize(segments), ["customer_id"]),
        "product_key": star.products.select("product_key", "stock_code", "description"),
        "country_key": star.countries.select("country_key", "country_name"),
    }
    return lookup_join_all(star.fact.drop("date_key"), lookups).select(
        SALES_EXTRACT.columns
    )
