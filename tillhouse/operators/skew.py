"""Detect skewed (hot) keys and distribute their rows across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_hot_key_rows, materialize, get_shuffle_partitions

SLICE = "_slice"
ROW_IN_SLICE = "_row_in_slice"

# The sample fraction is chosen to yield about this many rows for a key at the minimum hot key size.
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets are hashed to tasks and may collide, so allocate several for each task a key would fill.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the ``keys`` values with too many rows for one task, and the salt bucket count for each.

    This only affects partitioning. False positives and false negatives do not change results.
    """

    keys: Sequence[str]
    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. The null key can also be hot."""
        return F.xxhash64(*self.keys).isin(list(self.pieces_by_hash))

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        bucket_counts = F.map_from_arrays(
            F.lit(list(self.pieces_by_hash)), F.lit(list(self.pieces_by_hash.values()))
        )
        return F.when(self.is_hot(), bucket_counts[F.xxhash64(*self.keys)]).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` to estimate which keys exceed half the average row count of a shuffle partition.

    The number of such keys is below twice the partition count, which bounds the rows collected to the driver.
    """
    spark = df.sparkSession
    min_hot_rows = get_hot_key_rows(spark)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
    sample_counts = dict(
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(sample_fraction, seed=0)
        .rollup("hash")
        .count()
        .where(F.col("count") > min_hot_rows * sample_fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(
        sample_counts.pop(None, 0) / max_hot_keys, min_hot_rows * sample_fraction
    )
    hot_counts = {
        key: count for key, count in sample_counts.items() if count > threshold
    }
    return HotKeys(
        keys,
        {
            key: math.ceil(_SPLITS_PER_TASK * count / threshold)
            for key, count in hot_counts.items()
        },
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes rows sharing a key and is stable across task retries.

    Hashing the column values separates distinct rows. The input partition ID spreads out exact duplicates.
    """
    return F.xxhash64(*df.columns, F.spark_partition_id())


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into evenly sized, sorted partitions.

    ``SLICE`` is the partition ID, and ``ROW_IN_SLICE`` is consecutive within each partition. Tied rows are
    spread across adjacent partitions. The result is materialized because Spark resamples the range boundaries
    each time it evaluates a range partitioning.
    """
    return materialize(
        df.repartitionByRange(*order_by, row_salt(df))
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                SLICE: F.spark_partition_id(),
                ROW_IN_SLICE: F.monotonically_increasing_id(),
            }
        )
    )
