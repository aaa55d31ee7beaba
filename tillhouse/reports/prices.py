"""Price history and price-volume revenue bridge reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.lines import all_not_null, sales
from tillhouse.functions.money import CENTS_TYPE, safe_divide, to_cents, total
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.session import materialize


def price_periods(lines: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Return one row per product and period of constant modal price, with the ``price_change`` from the prior period.

    A month's modal price is the one on the most invoices; on a tie, the current price carries forward. It starts a
    new period only if it reaches ``min_invoices`` over its consecutive months as the mode, which filters out one-off
    typos and discounts. ``until_month`` is exclusive, and months without sales do not end a period.
    """
    grouped = (
        sales(lines, "invoice_date")
        .where(_is_paid())
        .groupBy("stock_code", truncate_to_month("day").alias("month"), "price")
    )
    invoice_counts = grouped.agg(F.count_distinct("invoice").alias("invoices"))
    top_two = top_n_per_group(
        invoice_counts, ["stock_code", "month"], [F.desc("invoices"), "price"], 2
    )
    runner_up_count = F.lead("invoices", default=0).over(
        Window.partitionBy("stock_code", "month").orderBy("place")
    )
    modal_prices = top_two.withColumn(
        "leads", (F.col("place") == 1) & (F.col("invoices") > runner_up_count)
    ).where("leads")

    window = Window.partitionBy("stock_code").orderBy("month")
    prev_price = F.lag("price").over(window)
    price_changed = ~F.col("price").eqNullSafe(F.col("previous_price"))
    with_run_id = modal_prices.withColumn("previous_price", prev_price).withColumn(
        "run", F.count_if(price_changed).over(window)
    )
    runs = with_run_id.groupBy("stock_code", "run", "price").agg(
        F.min("month").alias("month"), F.sum("invoices").alias("invoices")
    )
    confirmed_runs = runs.where(F.col("invoices") >= min_invoices).withColumn(
        "previous_price", prev_price
    )
    return confirmed_runs.where(price_changed).select(
        "stock_code",
        F.col("month").alias("from_month"),
        F.lead("month").over(window).alias("until_month"),
        "price",
        (safe_divide("price", "previous_price") - 1).alias("price_change"),
    )


def monthly_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change of all dated sales into five effects that reconcile to the cent.

    Products with paid sales in only one of the two months count as gained or lost. For the rest, the volume effect
    is the change in units at the previous month's average price, truncated to cents per product. ``other_effect`` is
    the change in corrections, refunds and lines without a product, and the price effect is the residual. A month
    without sales is included if the previous month had sales, up to the last month with sales.
    """
    product = F.when(_is_paid(), F.col("stock_code")).alias("product")
    grouped = sales(lines, "invoice_date").groupBy(
        product, truncate_to_month("day").alias("month_start")
    )
    monthly_totals = materialize(
        grouped.agg(F.sum("quantity").alias("units"), total("revenue").alias("revenue"))
    )
    prev_totals = monthly_totals.withColumn(
        "month_start", F.add_months("month_start", 1)
    )
    prev_totals = prev_totals.where(
        F.col("month_start") <= monthly_totals.agg(F.max("month_start")).scalar()
    )
    unioned = monthly_totals.unionByName(
        prev_totals.toDF("product", "month_start", "old_units", "old_revenue"), True
    )
    products = unioned.groupBy("product", "month_start").agg(
        *(F.sum(name).alias(name) for name in unioned.columns[2:])
    )

    units_delta = F.col("units") - F.col("old_units")
    is_product = all_not_null("product")
    volume_cents = F.call_function(
        "div", units_delta * F.col("old_revenue") * 100, F.col("old_units")
    )
    effects = {
        "gained_products": total("revenue", where=is_product & F.isnull("old_revenue")),
        "lost_products": -total("old_revenue", where=is_product & F.isnull("revenue")),
        "volume_effect": total(
            volume_cents.cast("decimal(20,0)") / 100, where=is_product
        ),
        "other_effect": total("revenue", where=~is_product)
        - total("old_revenue", where=~is_product),
    }
    amounts = {
        "previous_revenue": total("old_revenue"),
        **effects,
        "total_revenue": total("revenue"),
    }
    bridge = products.groupBy("month_start").agg(
        *(to_cents(amount).alias(name) for name, amount in amounts.items())
    )
    residual = (
        F.col("total_revenue") - F.col("previous_revenue") - sum(map(F.col, effects))
    )
    price_effect = residual.cast(CENTS_TYPE).alias("price_effect")
    return bridge.select(
        "month_start", "previous_revenue", *effects, price_effect, "total_revenue"
    )


def _is_paid() -> Column:
    return all_not_null("stock_code") & (F.col("quantity") > 0) & (F.col("price") > 0)
