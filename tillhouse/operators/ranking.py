"""Row numbering, ntiles and top-N selection without moving a whole table or group to a single partition."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.skew import ROW_IN_SLICE, SLICE, sort_into_slices
from tillhouse.session import get_hot_key_rows, get_shuffle_partitions

# Ranges are hash-partitioned and may collide, so use several per task.
_RANGES_PER_TASK = 4
# Range boundaries come from a sample sized to include this many rows of a key at the hot-key threshold.
_SAMPLES_PER_RANGE = 100


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle, so a skewed group shuffles only ``count`` rows per task. This
    applies for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.where(F.col(rank_col) <= count)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. Ties in ``order_by`` are broken arbitrarily.

    Each sorted slice is offset by the row count of the preceding slices. Only one row per slice is collected.
    """
    sliced = sort_into_slices(df, order_by)
    slice_stats = sorted(
        sliced.groupBy(SLICE).agg(F.min(ROW_IN_SLICE), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE] + 1 if slice_stats else 1)
    for index, first_row, size in slice_stats:
        offsets[index] = start - first_row
        start += size
    offset = F.lit(offsets).cast("array<bigint>")[F.col(SLICE)]
    return sliced.select((F.col(ROW_IN_SLICE) + offset).alias(output_col), *df.columns)


@dataclass(frozen=True)
class RowNumbering:
    """Like :func:`with_row_number`, for an expensive DataFrame that maps one-to-one to a cheap, immutable source.

    Both must have the ``order`` columns. Range ``limits`` and ``sizes`` are computed from the source and inlined as
    literals, so the DataFrame is evaluated once, is not materialized, and gets the same row numbers on retries.
    """

    order: Sequence[str]
    limits: Column
    sizes: Sequence[int]

    @classmethod
    def measure(cls, source: DataFrame, order_by: Sequence[str]) -> Self:
        """Split ``source`` into a few ranges per task and count their rows. The target DataFrame need not exist yet."""
        spark = source.sparkSession
        sample = (
            source.select(*order_by)
            .sample(min(1.0, _SAMPLES_PER_RANGE / get_hot_key_rows(spark)), seed=0)
            .hint("rebalance")
        )
        ranges = sample.repartitionByRange(
            _RANGES_PER_TASK * get_shuffle_partitions(spark), *order_by
        )
        min_keys = ranges.groupBy(F.spark_partition_id()).agg(
            F.to_json(F.min(F.struct(*order_by)))
        )
        lower_bounds = [bound for _, bound in sorted(min_keys.collect())]
        boundaries = F.from_json(
            F.lit(f"[{','.join(lower_bounds)}]"),
            f"array<{sample.schema.simpleString()}>",
        )
        sizes = dict(
            _assign_range_slices(source, order_by, boundaries, len(lower_bounds))
            .groupBy(SLICE)
            .count()
            .collect()
        )
        return cls(
            order_by,
            boundaries,
            [sizes.get(index, 0) for index in range(len(lower_bounds) + 1)],
        )

    def apply(self, df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
        """Add row numbers. Ranges cannot split ties, so fall back to :func:`with_row_number` if one is too large."""
        spark = df.sparkSession
        if max(self.sizes) > max(
            get_hot_key_rows(spark), 2 * sum(self.sizes) / get_shuffle_partitions(spark)
        ):
            return with_row_number(df, self.order, output_col, start)
        offsets = list(accumulate(self.sizes[:-1], initial=start - 1))
        row_in_range = F.row_number().over(
            Window.partitionBy(SLICE).orderBy(*self.order)
        )
        row_number = (
            F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(SLICE)]
            + row_in_range
        )
        return _assign_range_slices(
            df, self.order, self.limits, len(self.sizes) - 1
        ).select(row_number.alias(output_col), *df.columns)


def get_next_key(df: DataFrame, key: str) -> int:
    """Return the next surrogate key: the current maximum plus 1, or 1 for an empty table."""
    return get_next_keys(df, key)[key]


def get_next_keys(
    df: DataFrame, key: str, foreign_keys: Sequence[str] = ()
) -> dict[str, int]:
    """Compute :func:`get_next_key` for the primary ``key`` and the nullable ``foreign_keys`` in a single scan."""
    keys = [key, *foreign_keys]
    [(null_count, *max_values)] = df.agg(
        F.count_if(F.isnull(key)), *map(F.max, keys)
    ).collect()
    if null_count:
        raise ValueError(
            f"{null_count} stored rows have no {key}; new keys could collide with lost ones."
        )
    return {
        name: 1 if value is None else value + 1
        for name, value in zip(keys, max_values, strict=True)
    }


def with_ntiles(
    df: DataFrame,
    metrics: Mapping[str, Column],
    id_col: str,
    num_buckets: int,
    period_col: str | None = None,
) -> DataFrame:
    """Add one exact ``ntile`` per numeric metric, ordered by the metric, then ``id_col``, nulls first.

    If the date column ``period_col`` is given, each date is bucketed separately. ``id_col`` must be unique within a
    period. All metrics share one distributed sort.
    """
    group_cols = [period_col, "_metric"] if period_col else ["_metric"]
    unpivoted = df.select(
        "*", F.posexplode(F.array(*metrics.values())).alias("_metric", "_value")
    )
    sliced = sort_into_slices(unpivoted, [*group_cols, "_value", id_col])

    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("size").over(group_window.orderBy(SLICE)) - F.col("size")
    slice_stats = (
        sliced.groupBy(*group_cols, SLICE)
        .agg(F.min(ROW_IN_SLICE).alias("first_row"), F.count("*").alias("size"))
        .withColumns(
            {
                "_shift": rows_before - F.col("first_row"),
                "_size": F.sum("size").over(group_window),
            }
        )
        .select(*group_cols, SLICE, "_shift", "_size")
    )
    # Safe to broadcast: groups are contiguous, so there is at most one row per slice plus one per metric and date.
    joined = join_on(
        sliced, F.broadcast(slice_stats), [*group_cols, SLICE], match_nulls=True
    )
    bucket = _bucket(F.col(ROW_IN_SLICE) + F.col("_shift"), F.col("_size"), num_buckets)
    ntile_cols = [
        F.max(F.when(F.col("_metric") == index, F.col("_bucket"))).alias(name)
        for index, name in enumerate(metrics)
    ]
    return joined.withColumn("_bucket", bucket).groupBy(*df.columns).agg(*ntile_cols)


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[str], boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add ``SLICE``, the number of range boundaries at or below each row's sort key, using binary search."""
    df = df.withColumns({SLICE: F.lit(0), "_key": F.struct(*order_by)})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_slice = F.col(SLICE) + (1 << bit)
        meets_lower_bound = F.col("_key") >= F.get(boundaries, candidate_slice - 1)
        df = df.withColumn(
            SLICE, F.when(meets_lower_bound, candidate_slice).otherwise(F.col(SLICE))
        )
    return df


def _bucket(index: Column, num_rows: Column, num_buckets: int) -> Column:
    """Return the 1-based bucket for a 0-based ``index``. The first ``num_rows % num_buckets`` get one extra row."""
    base_size = _integer_divide(num_rows, F.lit(num_buckets))
    num_larger_buckets = num_rows % num_buckets
    in_larger_bucket = index < num_larger_buckets * (base_size + 1)
    bucket_index = F.when(
        in_larger_bucket, _integer_divide(index, base_size + 1)
    ).otherwise(_integer_divide(index - num_larger_buckets, base_size))
    return (bucket_index + 1).cast("int")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
