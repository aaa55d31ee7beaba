"""Skew-aware window functions: previous and next non-null values and running sums per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.skew import (
    ROW_IN_SLICE,
    SLICE,
    find_hot_keys,
    sort_into_slices,
)

_UNSPLIT = -1


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window whose partitions may span multiple tasks, sorted in ascending order with nulls first.

    Non-skewed keys use a regular window. Each hot key is split into consecutive slices, which are windowed
    independently and then combined with the aggregate of the preceding slices.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Create a window partitioned by ``keys``, or a global one if empty. ``df`` is evaluated more than once."""
        if not keys:
            return cls(
                sort_into_slices(df, order_by).drop(ROW_IN_SLICE), keys, order_by, True
            )
        unsplit = df.withColumn(SLICE, F.lit(_UNSPLIT))
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(unsplit, keys, order_by, False)
        sliced = sort_into_slices(df.where(hot_keys.is_hot()), [*keys, *order_by]).drop(
            ROW_IN_SLICE
        )
        return cls(
            sliced.unionByName(unsplit.where(~hot_keys.is_hot())), keys, order_by, True
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self._rows.drop(SLICE)

    def where(self, condition: Column) -> Self:
        """Keep only the rows matching ``condition`` for subsequent window operations."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the preceding rows."""
        return self._scan(
            output_col, value, _last_non_null, F.coalesce, backwards=False
        )

    def with_next(self, output_col: str, value: Column) -> Self:
        """Add the first non-null ``value`` from the following rows."""
        return self._scan(output_col, value, _last_non_null, F.coalesce, backwards=True)

    def with_sum_before(self, output_col: str, value: Column) -> Self:
        """Add the sum of ``value`` over the preceding rows, or 0 for the first row."""
        return self._sum(output_col, value, backwards=False)

    def with_sum_after(self, output_col: str, value: Column) -> Self:
        """Add the sum of ``value`` over the following rows, or 0 for the last row."""
        return self._sum(output_col, value, backwards=True)

    def _sum(self, output_col: str, value: Column, backwards: bool) -> Self:
        summed = self._scan(
            output_col,
            value,
            F.sum,
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
            backwards,
        )
        return replace(
            summed, _rows=summed._rows.withColumn(output_col, F.zeroifnull(output_col))
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        backwards: bool,
    ) -> Self:
        """Add a running aggregate excluding the current row; ``combine`` merges two partial results, nearest first."""
        slice_window = _preceding_rows_window(
            [*self._keys, SLICE], self._order, backwards
        )
        scanned = self._rows.withColumn(output_col, aggregate(value).over(slice_window))
        if not self._split:
            return replace(self, _rows=scanned)

        is_final_row = (
            F.lead(F.lit(True))
            .over(_ordered_window([*self._keys, SLICE], self._order, backwards))
            .isNull()
        )
        slice_aggregates = (
            scanned.withColumn("_final", is_final_row)
            .where((F.col(SLICE) != _UNSPLIT) & F.col("_final"))
            .select(
                *self._keys, SLICE, combine(value, F.col(output_col)).alias("_result")
            )
        )
        cross_slice_window = _preceding_rows_window(self._keys, [SLICE], backwards)
        prefix_aggregates = slice_aggregates.select(
            *self._keys,
            SLICE,
            aggregate(F.col("_result")).over(cross_slice_window).alias("_far")
        )
        # Safe to broadcast: keys are contiguous, so there is at most one row per slice plus one per hot key.
        joined = join_on(
            scanned,
            F.broadcast(prefix_aggregates),
            [*self._keys, SLICE],
            "left",
            match_nulls=True,
        )
        return replace(
            self,
            _rows=joined.withColumn(
                output_col, combine(F.col(output_col), F.col("_far"))
            ).drop("_far"),
        )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _ordered_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(F.desc if backwards else F.asc, order_by)
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    return _ordered_window(keys, order_by, backwards).rowsBetween(
        Window.unboundedPreceding, -1
    )
