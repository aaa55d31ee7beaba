"""Join and union helpers, mainly for joining a large, skewed DataFrame to one of unknown size."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillhouse.operators.skew import HotKeys, find_hot_keys, row_salt
from tillhouse.session import (
    get_broadcast_bytes,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)

_SALT = "_piece"
# Enough for any fixed-width value, or for the offset and padding of a variable-width one.
_BYTES_PER_VALUE = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping the key columns from ``left``. Set ``match_nulls`` for null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class LookupJoin:
    """Strategy for joining a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise a sort-merge join is used: hot keys are
    salted across several tasks, and only the lookup rows for those keys are replicated.
    """

    keys: Sequence[str]
    broadcast: bool
    hot: HotKeys | None

    @classmethod
    def measure(cls, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> Self:
        """Profile both sides and choose a strategy, which can be reused as long as their sizes stay the same."""
        return cls.choose(df, keys, fits_broadcast(lookup_df))

    @classmethod
    def choose(cls, df: DataFrame, keys: Sequence[str], broadcast: bool) -> Self:
        """Choose a strategy for a lookup table whose size has already been checked."""
        return cls(keys, broadcast, hot=None if broadcast else find_hot_keys(df, keys))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "left",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Apply a ``left``, ``inner``, ``semi`` or ``anti`` join. Other types would expose replicated lookup rows."""
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(
                f"A lookup is a left, inner, semi or anti join, not {how!r}."
            )
        if self.broadcast:
            return join_on(df, F.broadcast(lookup_df), self.keys, how, match_nulls)
        if not self.hot:
            return join_on(df, lookup_df.hint("merge"), self.keys, how, match_nulls)
        num_salts = self.hot.pieces()
        salted = df.withColumn(_SALT, F.pmod(row_salt(df), num_salts).cast("int"))
        replicated = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_on(
            salted, replicated.hint("merge"), [*self.keys, _SALT], how, match_nulls
        ).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Plan and apply a :class:`LookupJoin`. Both sides may be evaluated twice, so materialize expensive inputs."""
    return LookupJoin.measure(df, lookup_df, keys).join(df, lookup_df, how, match_nulls)


def lookup_join_all(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left :func:`lookup_join` for each entry in ``lookups``, which maps join keys to lookup tables.

    All joins are planned against the original DataFrame, so planning one never recomputes an earlier join.
    """
    can_broadcast = dict(
        zip(lookups, _check_broadcast_sizes(list(lookups.values())), strict=True)
    )
    strategies = run_concurrently(
        df.sparkSession,
        lambda key: LookupJoin.choose(df, [key], can_broadcast[key]),
        lookups,
    )
    joined = df
    for strategy, lookup_df in zip(strategies, lookups.values(), strict=True):
        joined = strategy.join(joined, lookup_df)
    return joined


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key. ``right`` should be the smaller side.

    Unless ``right`` can be broadcast, both sides are salted to split each key's matches into a grid of tiles. Each
    tile has about ``tile_rows`` rows per side, and the tiles are joined in parallel.
    """
    if fits_broadcast(right):
        return join_on(left, F.broadcast(right), keys)
    num_salts = F.ceil(F.count("*") / tile_rows)
    grid_widths = materialize(right.groupBy(*keys).agg(num_salts.alias("_width")))
    left = materialize(lookup_join(left, grid_widths, keys, "inner"))
    grid_sizes = materialize(
        left.groupBy(*keys, "_width").agg(num_salts.alias("_height"))
    )

    def assign_salt(size_col: str, df: DataFrame) -> Column:
        return F.pmod(row_salt(df), size_col)

    def explode_salts(size_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(size_col) - 1))

    def partition_by_tile(df: DataFrame, x_salt: Column, y_salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, grid_sizes, keys, "inner")
            .withColumn("_across", x_salt)
            .withColumn("_down", y_salt)
        )
        # Tiles are small before the join and large after it, so their partitions must not be coalesced.
        return salted.drop("_width", "_height").repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    tile_keys = [*keys, "_across", "_down"]
    left = left.drop("_width")
    salted_left = partition_by_tile(
        left, x_salt=explode_salts("_width"), y_salt=assign_salt("_height", left)
    )
    salted_right = partition_by_tile(
        right, x_salt=assign_salt("_width", right), y_salt=explode_salts("_height")
    )
    return join_on(salted_left, salted_right.hint("merge"), tile_keys).drop(
        "_across", "_down"
    )


def prefilter(df: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Semi join ``df`` to ``allowed_values`` if those values are small enough to broadcast.

    Otherwise all rows are returned. Use this to reduce a later shuffle whose result does not depend on the filter.
    """
    return (
        join_on(df, F.broadcast(allowed_values), allowed_values.columns, "semi")
        if fits_broadcast(allowed_values)
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _check_broadcast_sizes([df])[0]


def _check_broadcast_sizes(dfs: Sequence[DataFrame]) -> list[bool]:
    """Check each DataFrame against the broadcast threshold using a single query."""
    threshold = get_broadcast_bytes(dfs[0].sparkSession)
    if threshold <= 0:
        return [False] * len(dfs)
    row_bytes = union_all(
        df.select(
            sum(
                _estimate_bytes(F.col(field.name), field.dataType)
                for field in df.schema
            ).alias(f"table_{index}")
        )
        for index, df in enumerate(dfs)
    )
    [sizes] = row_bytes.agg(*map(F.sum, row_bytes.columns)).collect()
    return [(size or 0) <= threshold for size in sizes]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on the memory a value uses in a broadcast table."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, MapType):
        payload_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_bytes += _estimate_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return F.lit(_BYTES_PER_VALUE)
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_VALUE
