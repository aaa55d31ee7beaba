"""Block-based corpus storage and global counts of hashed keys, shared by the corpus-wide operators.

These operators derive a large number of small keys from the texts (n-grams, sketch segments, anchors) and need each
key's frequency joined back to its text. One Spark row per key would be many times the size of the corpus. Instead,
each block pre-aggregates its keys, shuffles one packed row to each hash bucket and gets one back. This also avoids
skew: a hot key that makes up a third of the corpus is shuffled once per block, like any other key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    encode_varints,
    dense_ranks,
    from_binary_array,
    decode_varints,
    to_dense_ids,
    find_run_offsets,
)
from tillhouse.llm.texts import (
    BATCH_BYTES,
    TextBatch,
    configure_workers,
    to_arrow_array,
)
from tillhouse.session import (
    BROADCAST_BYTES,
    get_broadcast_bytes,
    configured,
    new_work_folder,
    get_shuffle_partitions,
)
from tillhouse.sources.files import ManagedFolders

# An address packs three fields into 63 bits: input partition id, block index, and row or byte offset in the block.
_BLOCK_BITS, _PLACE_BITS = 12, 30
# Keep broadcasts small: an operator runs many consecutive lookups, and each broadcast lives until garbage collection.
_MAX_BROADCAST_SIZE = 8 * 1024 * 1024


class ScratchStorage:
    """Manages intermediate tables in the shared folder, where they survive executor loss."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own = ManagedFolders(spark)
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Small row groups bound the memory use of later scans."""
        folder = self._own.make(new_work_folder(self._spark, "corpus"))
        options = {
            "compression": "zstd",
            "parquet.block.size": 4 * BATCH_BYTES,
            "parquet.page.size.row.check.min": 1,
        }
        df.write.options(**options).mode("append").parquet(folder)
        stored_df = self._spark.read.schema(df.schema).parquet(folder)
        self._folders[stored_df] = folder
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given tables returned by :meth:`store`, or all stored tables if none are given."""
        for table in tables or list(self._folders):
            self._own.remove(self._folders.pop(table))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchStorage]:
    """Yield a :class:`ScratchStorage` that is cleared on exit, with shuffle file cleanup enabled after each step."""
    configure_workers(spark)
    scratch = ScratchStorage(spark)
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
        BROADCAST_BYTES: min(get_broadcast_bytes(spark), _MAX_BROADCAST_SIZE),
    }
    try:
        with configured(spark, settings):
            yield scratch
    finally:
        scratch.discard()


class Block(NamedTuple):
    """A batch of documents. ``address`` plus a row index or byte offset is unique and follows input order."""

    address: int
    rows: pa.Table
    texts: TextBatch


class KeyCounts(NamedTuple):
    """A block's distinct keys in ascending order, with their partial counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counted: np.ndarray | None = None) -> Self:
        """Count 64-bit ``keys``. Entries where the ``counted`` mask is false are lookup-only and contribute 0."""
        distinct_keys, counts = np.unique(keys, return_counts=True)
        if counted is not None:
            lookup_keys, lookup_counts = np.unique(keys[~counted], return_counts=True)
            counts[np.searchsorted(distinct_keys, lookup_keys)] -= lookup_counts
        return cls(distinct_keys, counts)


@dataclass(frozen=True)
class Corpus:
    """Documents stored as one compressed row per :class:`Block`, so that every pass sees the same blocks."""

    blocks: DataFrame
    schema: StructType
    text: str
    text_bytes: int

    @classmethod
    def store(
        cls, docs: DataFrame, text_col: str, persist: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Store all columns of ``docs`` without a shuffle.

        ``persist`` is :meth:`ScratchStorage.store`, or ``materialize`` if a lazy result will read the blocks later.
        """
        schema = "block long, text_bytes long, content binary"
        arrow_schema = to_arrow_layout(schema)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, batch in enumerate(batches):
                size = len(TextBatch.of(batch[text_col]).data)
                if block_index >> _BLOCK_BITS or size >> _PLACE_BITS:
                    raise ValueError(
                        "A partition holds over 8 GB of text, or one text over 1 GB; split it."
                    )
                address = (
                    TaskContext.get().partitionId() << _BLOCK_BITS | block_index
                ) << _PLACE_BITS
                yield from to_arrow_table(
                    [[address], [size], [_compress(batch)]], arrow_schema
                ).to_batches()

        blocks = persist(docs.mapInArrow(serialize_blocks, schema))
        return cls(
            blocks,
            docs.schema,
            text_col,
            blocks.agg(F.sum("text_bytes")).first()[0] or 0,
        )

    def totals(self, count_keys: Callable[[Block], KeyCounts]) -> DataFrame:
        """Aggregate each block's :class:`KeyCounts` across the corpus and return the totals keyed by block.

        Pass the result to :meth:`map_with` and read it with :func:`lookup_totals`. Its ``n_keys`` column sums to
        the number of distinct keys with a positive total. There are as many buckets as full blocks, so a bucket
        receives about as many keys as a block emits, regardless of corpus size.
        """
        n_buckets = max(
            math.ceil(self.text_bytes / BATCH_BYTES),
            2 * get_shuffle_partitions(self.blocks.sparkSession),
        )
        partial_ddl = "bucket int, block long, keys binary, counts binary"
        totals_ddl = "block long, bucket int, totals binary, n_keys long"
        text_col = self.text
        partial_schema = to_arrow_layout(partial_ddl)
        totals_schema = to_arrow_layout(totals_ddl)

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block
                for batch in batches
                for block in _deserialize_blocks(batch, text_col)
            ):
                keys, counts = count_keys(block)
                bucket = (keys >> 32) * n_buckets >> 32
                offsets = find_run_offsets(bucket)
                addresses = np.full(len(offsets) - 1, block.address)
                columns = [
                    bucket[offsets[:-1]],
                    addresses,
                    to_binary_array(keys, offsets),
                    encode_varints(counts, offsets),
                ]
                yield from to_arrow_table(columns, partial_schema).to_batches()

        def merge_counts(partials: pa.Table) -> pa.Table:
            keys, offsets = from_binary_array(partials["keys"], np.uint64)
            key_ids = to_dense_ids(keys)
            totals = np.bincount(key_ids, decode_varints(partials["counts"])).astype(
                np.int64
            )
            n_keys = np.zeros(len(partials), np.int64)
            n_keys[0] = np.count_nonzero(totals)
            columns = [
                partials["block"],
                partials["bucket"],
                encode_varints(totals[key_ids], offsets),
                n_keys,
            ]
            return to_arrow_table(columns, totals_schema)

        return (
            self.blocks.mapInArrow(emit_partial_counts, partial_ddl)
            .groupBy("bucket")
            .applyInArrow(merge_counts, totals_ddl)
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Sequence],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on ``block`` and apply ``func``, which returns the output columns."""
        text_col = self.text
        arrow_schema = to_arrow_layout(schema)

        def process_block(serialized: pa.Table, side_rows: pa.Table) -> pa.Table:
            [block] = _deserialize_blocks(serialized, text_col)
            return to_arrow_table(func(block, side_rows), arrow_schema)

        return (
            self.blocks.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def lookup_totals(keys: np.ndarray, block_totals: pa.Table) -> np.ndarray:
    """Return the corpus-wide total for each of the ``keys`` a block counted, from its :meth:`Corpus.totals` rows."""
    return decode_varints(block_totals.sort_by("bucket")["totals"])[dense_ranks(keys)]


def route_to_blocks(df: DataFrame, address_col: str) -> DataFrame:
    """Add the ``block`` cogroup key, which identifies the block containing each row's ``address_col``."""
    return df.withColumn("block", F.col(address_col).bitwiseAND(-1 << _PLACE_BITS))


def to_arrow_layout(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from Arrow, NumPy or Python columns."""
    return pa.table(
        [
            to_arrow_array(column, field.type)
            for column, field in zip(columns, schema, strict=True)
        ],
        schema=schema,
    )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(
    serialized: pa.RecordBatch | pa.Table, text_col: str
) -> Iterator[Block]:
    for address, content in zip(
        serialized["block"], serialized["content"], strict=True
    ):
        rows = pa.ipc.open_stream(
            content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        yield Block(address.as_py(), rows, TextBatch.of(rows[text_col]))
