"""Tests that every join strategy matches a plain join and distributes hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    get_max_partition_share,
    get_query_plan,
)
from tillhouse.operators.joins import (
    fits_broadcast,
    join_many_to_many,
    lookup_join,
    prefilter,
)
from tillhouse.session import BROADCAST_BYTES, configured


@pytest.fixture
def rows():
    rng = random.Random(1)
    return make_df(
        "key int, value int",
        [(rng.choice([1, 1, 1, None, None, 2, 3, 4]), n % 7) for n in range(150)],
    )


@pytest.fixture
def table():
    return make_df(
        "key int, name string",
        [(1, "hot"), (1, "twice"), (2, "cold"), (None, "null"), (9, "unused")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_plain_join(either_size, rows, table, how, match_nulls):
    condition = rows.key.eqNullSafe(table.key) if match_nulls else rows.key == table.key
    assert_same_rows(
        lookup_join(rows, table, ["key"], how, match_nulls),
        rows.join(table, condition, how).drop(table.key),
    )


def test_lookup_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="not 'full'"):
        lookup_join(rows, table, ["key"], "full")


def test_lookup_table_is_broadcast_only_within_threshold(spark, rows, table):
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(rows, table, ["key"]))
    with configured(spark, {BROADCAST_BYTES: 100}):
        assert "Broadcast" not in get_query_plan(lookup_join(rows, table, ["key"]))


def test_disabled_auto_broadcast_is_respected_unless_threshold_is_set(spark, table):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not fits_broadcast(table)
        with configured(spark, {BROADCAST_BYTES: 1_000}):
            assert fits_broadcast(table)


@pytest.mark.parametrize(
    "wrap",
    [lambda col: col, F.array, F.struct, lambda col: F.create_map(F.lit(1), col)],
)
def test_broadcast_threshold_uses_bytes_not_row_count(spark, wrap):
    def make_single_row_df(length):
        return spark.range(1).select(wrap(F.repeat(F.lit("x"), length)).alias("value"))

    with configured(spark, {BROADCAST_BYTES: 1_000}):
        assert fits_broadcast(make_single_row_df(10))
        assert not fits_broadcast(make_single_row_df(1_000))


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    fact_df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    )
    lookup_df = spark.range(6_000).select(
        F.col("id").alias("key"), F.col("id").alias("name")
    )
    assert get_max_partition_share(lookup_join(fact_df, lookup_df, ["key"])) < 0.25


def test_many_to_many_join_matches_plain_join(either_size, rows):
    right_df = rows.withColumnRenamed("value", "other")
    assert_same_rows(
        join_many_to_many(rows, right_df, ["key"], tile_rows=10),
        rows.join(right_df, "key"),
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, as_if_large):
    left_df = spark.range(200).withColumn("key", F.col("id") * 0)
    assert (
        get_max_partition_share(
            join_many_to_many(
                left_df, left_df.withColumnRenamed("id", "other"), ["key"], tile_rows=20
            )
        )
        < 0.25
    )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, rows):
    keys_df = make_df("key int", [(2,), (2,)])
    assert_same_rows(prefilter(rows, keys_df), rows.where("key = 2"))
    with configured(spark, {BROADCAST_BYTES: 0}):
        assert_same_rows(prefilter(rows, keys_df), rows)
