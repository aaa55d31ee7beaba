"""Recommend new products to each customer using association rules mined from baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.mining.baskets import find_pairs_with_totals
from tillhouse.operators.joins import join_many_to_many, lookup_join, union_all
from tillhouse.operators.ranking import with_row_number, top_n_per_group
from tillhouse.session import materialize
from tillhouse.sources.schemas import TableSpec

RECOMMENDATIONS = TableSpec(
    "recommendations", "customer_id bigint, place int, stock_code string"
)


def recommend(
    sales_lines: DataFrame,
    count: int = 10,
    best_sellers: int = 25,
    min_baskets: int = 3,
) -> DataFrame:
    """Recommend ``count`` products to each customer in ``sales_lines``, excluding past purchases and best sellers.

    Products are ranked by the confidence of the rules that match the customer's purchases, then by number of
    buyers. Products that appear in no rule are still eligible. Every frequent pair yields rules, and the join is
    split into blocks for hot keys (products with many buyers and many rules) to handle skew.
    """
    purchases = materialize(
        sales_lines.groupBy("customer_id", "stock_code").agg(
            F.count("*").alias("times")
        )
    )
    # Use the popularity rank as the item ID from here on, offset so that best sellers have ranks <= 0.
    buyer_counts = purchases.groupBy("stock_code").count()
    ranked_products = with_row_number(
        buyer_counts, [F.desc("count"), "stock_code"], "item", 1 - best_sellers
    )
    item_lookup = ranked_products.where(F.col("item") > 0).select("stock_code", "item")
    purchased_items = materialize(
        lookup_join(purchases, item_lookup, ["stock_code"], "inner").drop("stock_code")
    )

    items = lookup_join(
        sales_lines.select(F.col("invoice").alias("basket"), "stock_code"),
        item_lookup,
        ["stock_code"],
        "inner",
    )
    rules = build_association_rules(materialize(items.drop("stock_code")), min_baskets)
    rule_candidates = join_many_to_many(purchased_items, rules, ["item"]).select(
        "customer_id",
        F.col("suggests").alias("item"),
        # Decimal sums do not depend on row order, which keeps ties and therefore the ranking deterministic.
        (F.col("confidence") * F.sqrt("times")).cast("decimal(18,6)").alias("evidence"),
    )
    candidates = (
        union_all(
            [
                rule_candidates,
                _get_popular_candidates(purchases, purchased_items, count),
                purchased_items,
            ]
        )
        .where(F.col("item") <= item_lookup.count())
        .groupBy("customer_id", "item")
        .agg(F.sum("evidence").alias("evidence"), F.count("times").alias("owned"))
        .where(F.col("owned") == 0)
    )
    top_candidates = materialize(
        top_n_per_group(
            candidates, ["customer_id"], [F.desc("evidence"), "item"], count
        )
    )
    return lookup_join(top_candidates, item_lookup, ["item"], "inner").select(
        RECOMMENDATIONS.columns
    )


def build_association_rules(items: DataFrame, min_baskets: int) -> DataFrame:
    """Build ``item`` -> ``suggests`` rules with their ``confidence``, in both directions for each frequent pair."""

    def build_rule(
        antecedent_col: str, consequent_col: str, antecedent_count_col: str
    ) -> Column:
        confidence = safe_divide("baskets", antecedent_count_col).alias("confidence")
        return F.struct(
            F.col(antecedent_col).alias("item"),
            F.col(consequent_col).alias("suggests"),
            "baskets",
            confidence,
        )

    rules = F.array(
        build_rule("item_a", "item_b", "baskets_a"),
        build_rule("item_b", "item_a", "baskets_b"),
    )
    return materialize(
        find_pairs_with_totals(items, min_baskets).select(F.inline(rules))
    )


def _get_popular_candidates(
    purchases: DataFrame, purchased_items: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's ``count`` most popular unpurchased products, as popularity ranks.

    Each such product is at most ``count`` ranks after the start of the ranking or after a purchased product, and
    its rank is at most the number of purchased products plus ``count``.
    """
    item_counts = materialize(purchased_items.groupBy("customer_id").count())
    top_purchases = lookup_join(
        purchased_items, item_counts, ["customer_id"], "inner"
    ).where(F.col("item") < F.col("count") + count)
    start_ranks = (
        purchases.select("customer_id").distinct().withColumn("item", F.lit(0))
    )
    next_ranks = F.explode(F.sequence(F.col("item") + 1, F.col("item") + count))
    return union_all([start_ranks, top_purchases]).select(
        "customer_id", next_ranks.alias("item")
    )
