"""Tests that compare itemset counts and graph metrics with brute-force reference results."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    get_max_partition_share,
    line,
    make_lines_df,
    collect_rows,
    get_query_plan,
    query_duckdb,
    collect_sorted_rows,
)
from tillhouse.mining.baskets import compute_pair_metrics
from tillhouse.mining.jobs import product_centrality
from tillhouse.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_baskets,
    count_baskets_per_item,
)
from tillhouse.operators.graph import (
    _cached_edge_joiner,
    connected_components,
    page_rank,
)
from tillhouse.specifications import get_specification


def generate_baskets(sizes, items):
    rng = random.Random(3)
    return [sorted(rng.sample(range(items), size)) for size in sizes]


def make_basket_items_df(baskets):
    """Return one row per (basket, item), plus duplicates of the first basket's rows."""
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(
        "basket int, item int", rows + 9 * [(0, item) for item in baskets[0]]
    )


def count_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


def solve_page_rank(edges):
    """Solve the PageRank linear system and return (node, degree, score) for each node."""
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    transition_matrix = weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [
        (node, np.count_nonzero(row), pytest.approx(score, rel=0.0005))
        for node, row, score in zip(nodes, weights, scores, strict=True)
    ]


@pytest.mark.parametrize("min_baskets", [1, 3, 11])
def test_pair_counts_match_brute_force_across_basket_sizes(min_baskets):
    baskets = generate_baskets([2, 1] + [3] * 30 + [7] * 8 + [18] * 14, items=24)
    pairs_df = find_frequent_pairs(
        build_baskets(make_basket_items_df(baskets), min_baskets, block_size=3)
    )
    assert (
        {(a, b): count for a, b, count in collect_rows(pairs_df)}
        == count_frequent_itemsets(baskets, [2], min_baskets)
        != {}
    )


def test_itemset_and_item_counts_match_brute_force(either_size):
    baskets = generate_baskets([2] * 10 + [4] * 25 + [9] * 2, items=10)
    basket_data = build_baskets(
        make_basket_items_df(baskets), min_baskets=3, block_size=2
    )
    itemset_counts = {
        tuple(items): count
        for items, count in collect_rows(find_frequent_itemsets(basket_data))
    }
    assert itemset_counts == count_frequent_itemsets(baskets, range(2, 10), 3)
    assert max(map(len, itemset_counts)) == 4
    assert {
        (item,): count
        for item, count in collect_rows(count_baskets_per_item(basket_data))
    } == count_frequent_itemsets(baskets, [1], 3)


def test_basket_with_all_items_is_counted_without_enumerating_its_pairs(spark):
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    full_basket_df = items_df.withColumn("basket", F.lit(-1))
    pair_baskets_df = items_df.withColumn("basket", F.floor(items_df.item / 2))
    pairs_df = find_frequent_pairs(
        build_baskets(full_basket_df.union(pair_baskets_df), min_baskets=2)
    )
    assert collect_sorted_rows(pairs_df) == [
        (item, item + 1, 2) for item in range(0, 100_000, 2)
    ]


def test_pairs_are_aggregated_only_after_shuffle():
    pairs_df = find_frequent_pairs(
        build_baskets(
            make_basket_items_df(generate_baskets([4] * 20, items=8)), min_baskets=2
        )
    )
    operators = re.findall(
        r"(HashAggregate|Generate|Exchange) \(", get_query_plan(pairs_df)
    )
    assert operators == [
        "HashAggregate",
        "HashAggregate",
        "Generate",
        "Exchange",
        "Generate",
    ]


def test_shuffle_partitions_scale_with_pair_count_not_row_count(spark):
    def get_num_partitions(basket_size):
        df = (
            spark.range(100_000)
            .toDF("item")
            .withColumn("basket", F.floor(F.col("item") / basket_size))
        )
        plan = get_query_plan(find_frequent_pairs(build_baskets(df, min_baskets=1)))
        return int(re.search(r"hashpartitioning\(item_a.*?, (\d+)\)", plan)[1])

    cores = spark.sparkContext.defaultParallelism
    assert (get_num_partitions(2), get_num_partitions(500)) == (cores, max(cores, 100))


def test_hot_item_pairs_are_salted_and_counted_correctly(as_if_large):
    baskets = [
        [-1, *basket]
        for basket in generate_baskets([0] + [2] * 60 + [7] * 4 + [18] * 3, items=24)
    ]
    basket_data = build_baskets(
        make_basket_items_df(baskets), min_baskets=1, block_size=3
    )
    assert re.search(
        r"hashpartitioning\(item_a#\d+, pmod",
        get_query_plan(find_frequent_pairs(basket_data)),
    )
    pairs_df = find_frequent_pairs(basket_data._replace(min_baskets=3))
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count)
        for pair, count in count_frequent_itemsets(baskets, [2], 3).items()
    )


def test_null_item_in_large_basket_is_excluded_from_pairs(as_if_large):
    baskets = [[None, 2 * i, 2 * i + 1] for i in range(12)]
    pairs_df = find_frequent_pairs(
        build_baskets(make_basket_items_df(baskets), min_baskets=1, block_size=1)
    )
    assert collect_sorted_rows(pairs_df) == [(a, b, 1) for _, a, b in baskets]


def test_pair_metrics_ignore_nulls_and_duplicates_and_count_single_item_baskets(
    either_size,
):
    sale_rows = [
        ("1", "A"),
        ("1", "A"),
        ("1", ""),
        ("1", None),
        ("2", "A"),
        ("2", ""),
        ("3", "A"),
        ("4", "B"),
        ("5", None),
    ]
    non_sale_rows = [(invoice, code) for invoice in (None, "C6") for code in ("A", "")]
    lines_df = make_lines_df([line(*row) for row in sale_rows + non_sale_rows])
    assert collect_sorted_rows(compute_pair_metrics(lines_df, min_baskets=1)) == [
        ("", "A", 2, 2, 3, 1.0, 4 / 3)
    ]
    assert (
        collect_sorted_rows(
            compute_pair_metrics(lines_df.where("invoice > '2'"), min_baskets=1)
        )
        == []
    )


def test_connected_components_on_long_chain_star_and_cycle(either_size):
    chain = random.Random(0).sample(range(60), 60)
    star = [(150, leaf) for leaf in range(100, 140)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = make_df(
        "a int, b int", [*pairwise(chain), *star, *cycle, (300, 300), (301, None)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert [nodes for _, nodes in collect_sorted_rows(components_df)] == [
        list(range(60)),
        [*range(100, 140), 150],
        [200, 201, 202],
    ]


def test_page_rank_on_weighted_hub_path_and_isolated_edge(as_if_large):
    hub_edges = [(0, leaf, 1 + 500 * leaf) for leaf in range(1, 40)]
    edges = [*hub_edges, *[(a, b, 1) for a, b in pairwise(range(39, 50))], (90, 91, 7)]
    assert collect_sorted_rows(
        page_rank(make_df("a int, b int, weight bigint", edges))
    ) == solve_page_rank(edges)


def test_page_rank_does_not_broadcast_scores_or_leak_cached_rdds(spark, stored_plans):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 9)]
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert collect_sorted_rows(
        page_rank(make_df("a int, b int, weight bigint", edges))
    ) == solve_page_rank(edges)
    assert any("Join" in plan for plan in stored_plans)
    assert not any("Broadcast" in plan for plan in stored_plans)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_hub_edges_are_distributed_across_partitions_and_joined_once(as_if_large):
    edges = [edge for leaf in range(1, 401) for edge in [(0, leaf), (leaf, 0)]]
    scores_df = make_df("node int, score int", [(node, -node) for node in range(401)])
    with _cached_edge_joiner(
        make_df("node int, other int", edges), partitions=8
    ) as join_edges:
        joined_df = join_edges(scores_df).select("node", "other", "score")
        assert collect_sorted_rows(joined_df) == sorted(
            (src, dst, -src) for src, dst in edges
        )
        assert get_max_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_product_centrality_matches_reference_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = [
        pair[:3]
        for pair in collect_rows(
            query_duckdb(data_dir, get_specification("product_pairs"))
        )
    ]
    scores = collect_sorted_rows(product_centrality(spark, data_dir))
    assert scores == solve_page_rank(edges)
    assert sum(score for *_, score in scores) == pytest.approx(1, abs=1e-9)
