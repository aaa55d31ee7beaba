"""Tests that distributed row numbers, ntiles and skew-aware windows match Spark's single-task windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    get_max_partition_share,
    collect_sorted_rows,
)
from tillhouse.operators.ranking import (
    RowNumbering,
    get_next_key,
    with_row_number,
    with_ntiles,
)
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.operators.skew import find_hot_keys, sort_into_slices


def make_df_with_ties(count):
    rng = random.Random(count)
    rows = [
        (
            row_id or None,
            rng.choice(["2020-01-01", "2020-01-01", "2020-02-01", None]),
            rng.choice([None, 1, 1, 2]),
        )
        for row_id in rng.sample(range(count), count)
    ]
    return make_df("id bigint, period date, value int", rows)


def make_skewed_df(spark, hot_key=0):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(6_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("count", [0, 1, 200])
def test_row_numbers_are_consecutive_and_follow_sort_order(either_size, count):
    df = make_df_with_ties(count)
    order_by = [F.desc("value"), "id"]
    expected_col = (
        F.row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    ).alias("number")
    assert_same_rows(
        with_row_number(df, order_by, "number", start=2**40),
        df.select(expected_col, "*"),
    )


@pytest.mark.parametrize("count", [0, 1, 200])
def test_row_numbering_from_source_boundaries_matches_with_row_number(
    either_size, count
):
    df = make_df_with_ties(count)
    order_by = ["period", "value", "id"]
    assert_same_rows(
        RowNumbering.measure(df, order_by).apply(df, "number", 7),
        with_row_number(df, order_by, "number", 7),
    )


def test_row_numbering_avoids_materialization_and_distributes_hot_key(
    spark, as_if_large, stored_plans
):
    df = make_skewed_df(spark)
    numbered_df = RowNumbering.measure(df, ["key", "id"]).apply(df, "number")
    assert stored_plans == []
    assert collect_sorted_rows(numbered_df.select("number")) == [
        (number,) for number in range(1, 6_001)
    ]
    assert get_max_partition_share(numbered_df.where("key = 0")) < 0.5
    assert (
        get_max_partition_share(
            RowNumbering.measure(df, ["key"]).apply(df, "number").where("key = 0")
        )
        < 0.5
    )


def test_duplicate_rows_get_unique_row_numbers(spark, as_if_large):
    duplicates_df = spark.range(500, numPartitions=7).select(
        F.lit("same").alias("value")
    )
    assert collect_sorted_rows(with_row_number(duplicates_df, ["value"], "number")) == [
        (number, "same") for number in range(1, 501)
    ]


@pytest.mark.parametrize(
    ("count", "period"), [(0, None), (3, None), (5, None), (103, None), (61, "period")]
)
def test_with_ntiles_matches_builtin_ntile(as_if_large, count, period):
    df = make_df_with_ties(count)
    metrics = {"up": F.col("value"), "down": -F.col("value")}
    window = Window.partitionBy(period or F.lit(0))
    expected_df = df.withColumns(
        {
            name: F.ntile(5).over(window.orderBy(metric, "id"))
            for name, metric in metrics.items()
        }
    )
    assert_same_rows(with_ntiles(df, metrics, "id", 5, period), expected_df)


def test_get_next_key_returns_max_plus_one_and_rejects_null_keys():
    assert get_next_key(make_df("key bigint", []), "key") == 1
    assert get_next_key(make_df("key bigint", [(9,), (2,)]), "key") == 10
    with pytest.raises(ValueError, match="have no key"):
        get_next_key(make_df("key bigint", [(9,), (None,)]), "key")


@pytest.mark.parametrize("keys", [[], ["period"]])
def test_skew_aware_window_matches_builtin_window(either_size, keys):
    df, value = make_df_with_ties(120), F.col("value")
    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    sparse_id = F.when(F.col("id") % 50 == 0, F.col("id"))
    expected_df = df.withColumns(
        {
            "previous": F.last(sparse_id, ignorenulls=True).over(preceding_window),
            "next": F.first(sparse_id, ignorenulls=True).over(following_window),
            "before": F.zeroifnull(F.sum(value).over(preceding_window)),
            "after": F.zeroifnull(F.sum(value).over(following_window)),
        }
    )
    skew_aware_window = (
        SkewAwareWindow.of(df, keys, ["id"])
        .with_previous("previous", sparse_id)
        .with_next("next", sparse_id)
    )
    assert_same_rows(
        skew_aware_window.with_sum_before("before", value)
        .with_sum_after("after", value)
        .rows(),
        expected_df,
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_find_hot_keys_detects_only_skewed_key(spark, as_if_large, hot_key):
    df = make_skewed_df(spark, hot_key)
    assert collect_sorted_rows(
        df.where(find_hot_keys(df, ["key"]).is_hot()).select("key").distinct()
    ) == [(hot_key,)]


def test_sort_distributes_hot_key_across_partitions(spark, as_if_large):
    assert (
        get_max_partition_share(sort_into_slices(make_skewed_df(spark), ["key"])) < 0.2
    )


def test_skew_aware_window_distributes_hot_key_across_partitions(spark, as_if_large):
    skew_aware_window = SkewAwareWindow.of(
        make_skewed_df(spark), ["key"], ["id"]
    ).with_sum_before("before", F.lit(1))
    assert get_max_partition_share(skew_aware_window.rows()) < 0.25
