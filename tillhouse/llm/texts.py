"""Text batches stored as flat byte buffers, and helpers for computing Spark columns from them with Arrow UDFs."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import from_binary_array, hash_spans
from tillhouse.session import set_conf_if_unset

# Approximate amount of text a task processes at a time, regardless of row count. A longer text gets its own batch.
BATCH_BYTES = 2 * 1024 * 1024

# glibc and mimalloc allocator settings that let a worker reuse memory across batches,
# instead of returning it to the OS and page-faulting it back in.
_ALLOCATOR_DEFAULTS = {
    "MALLOC_MMAP_THRESHOLD_": 16 * BATCH_BYTES,
    "MALLOC_TRIM_THRESHOLD_": 64 * BATCH_BYTES,
    "MIMALLOC_PURGE_DELAY": 10_000,
}


class WordSpans(NamedTuple):
    """The byte range of every word in a batch, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as concatenated UTF-8 bytes and offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        return cls(*from_binary_array(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> WordSpans:
        """Return the byte spans of whitespace-delimited words."""
        is_space = is_whitespace(self.data)
        is_boundary = np.ones(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[:-1] | is_space[1:]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(~is_space & is_boundary[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(~is_space & is_boundary[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each ASCII-lowercased word, and the per-text offsets into the hashes."""
        starts, ends, offsets = self.words()
        lowercased = self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        return hash_spans(lowercased, starts, ends - starts), offsets


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes (those after the first byte of a character)."""
    return data & 0xC0 == 0x80


def configure_workers(spark: SparkSession) -> None:
    """Set Arrow batch size and worker allocator defaults, and add this library to local workers' ``PYTHONPATH``."""
    set_conf_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    for name, value in _ALLOCATOR_DEFAULTS.items():
        sc.environment.setdefault(name, str(value))
    search_path = [
        entry
        for entry in sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        if entry
    ]
    if sc.master.startswith("local") and root not in search_path:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*search_path, root])


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each Arrow batch of ``input_col``.

    Existing columns with the same names are replaced. Other columns stay in the JVM, and nothing is shuffled.
    """
    configure_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(batch: pa.Array) -> pa.Array:
        columns = [
            to_arrow_array(column, field.type)
            for column, field in zip(compute(batch), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    result = F.arrow_udf(compute_batch, result_type)(input_col)
    return df.withColumns({field.name: result[field.name] for field in fields})


def to_arrow_array(
    column: pa.Array | pa.ChunkedArray | Sequence, data_type: pa.DataType
) -> pa.Array:
    """Convert Arrow, NumPy or Python values to a single Arrow array of type ``data_type``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
