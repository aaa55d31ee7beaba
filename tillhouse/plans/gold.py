"""Gold layer: three revenue marts and the customer segments, fully recomputed from the star schema."""

from operator import call

from pyspark.sql import DataFrame

from tillhouse.plans import marts, rfm, tables
from tillhouse.plans.silver import Star, read_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, materialize


def load_gold(warehouse: Warehouse) -> None:
    """Overwrite the four marts and publish them after all writes complete."""
    write_marts(warehouse, read_star(warehouse))
    warehouse.publish(*tables.GOLD)


def write_marts(warehouse: Warehouse, star: Star) -> None:
    """Overwrite the four marts concurrently. The three that need no product data share one fact table scan."""

    def write_product_mart() -> None:
        warehouse.table(tables.TOP_PRODUCTS).replace(
            marts.top_products(star.fact, star.products)
        )

    def write_invoice_marts() -> None:
        totals = materialize(marts.invoice_revenue(star.fact))
        builders = {
            tables.REVENUE_MONTHLY: lambda: marts.monthly_revenue(totals, star.dates),
            tables.REVENUE_COUNTRY: lambda: marts.country_revenue(
                totals, star.countries
            ),
            tables.RFM_ANALYSIS: lambda: customer_segments(
                warehouse, totals, star.customers, star.dates, summed=True
            ),
        }
        run_concurrently(
            warehouse.spark,
            lambda spec: warehouse.table(spec).replace(builders[spec]()),
            builders,
        )

    run_concurrently(warehouse.spark, call, [write_product_mart, write_invoice_marts])


def customer_segments(
    warehouse: Warehouse,
    fact: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    summed: bool = False,
) -> DataFrame:
    """Compute RFM segments with the warehouse's configured scoring. See :func:`rfm.get_purchases` for ``summed``."""
    scoring = (
        rfm.DOCUMENTED_SCORING
        if warehouse.settings.documented_segments
        else rfm.PUBLISHED_SCORING
    )
    return rfm.segments(rfm.get_purchases(fact, customers, dates, summed), scoring)
