"""Sequence packing: split tokenised documents into pieces and pack them into fixed-length training sequences."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.blocks import to_arrow_layout, to_arrow_table
from tillhouse.llm.patterns import Pattern, plan_patterns
from tillhouse.llm.texts import TextBatch, configure_workers, with_computed_columns
from tillhouse.llm.vocabulary import build_word_encoder
from tillhouse.operators.ranking import with_row_number
from tillhouse.session import materialize


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and
    ``tokens`` (little-endian 32-bit integers). A null or empty text yields one piece with only ``eos_token_id``.
    Rows are split independently, even if their ids are null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    encoder = spark.sparkContext.broadcast(
        build_word_encoder(Tokenizer.from_file(tokenizer_path))
    )
    schema = StructType(
        [
            docs.schema[doc_id],
            *StructType.fromDDL("piece int, start long, length long, tokens binary"),
        ]
    )
    layout = to_arrow_layout(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = encoder.value(TextBatch.of(batch.column(1)))
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            piece_idx = concat_ranges(0, n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            tokens = to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(piece_lengths)
            )
            columns = [
                batch.column(0).take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                piece_lengths,
                tokens,
            ]
            yield from to_arrow_table(columns, layout).to_batches()

    return docs.select(doc_id, text).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, without gaps, using as few sequences as the planner finds.

    Only the ``length`` histogram is collected, so the cost of :func:`plan_patterns` is independent of corpus size.
    Pieces are then numbered by length and ``order_by`` in a range-partitioned sort, which spreads a frequent length
    across tasks, and each row number maps to a slot in the plan. Tied and duplicate pieces get separate slots, and
    existing output columns are overwritten. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}."
            )
        histogram[length] = count
    slot_index = pieces.sparkSession.sparkContext.broadcast(
        _SlotIndex(plan_patterns(histogram))
    )

    numbered = with_row_number(pieces, ["length", *order_by], "sequence_id", start=0)
    return with_computed_columns(
        numbered,
        "sequence_id",
        "sequence_id long, offset long",
        lambda n: slot_index.value.find(n),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``tokens`` and piece start offsets as ``boundaries``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    tokens = F.aggregate(
        pieces["tokens"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        tokens.alias("tokens"), pieces["offset"].alias("boundaries")
    )


class _SlotIndex:
    """Index of the slots in a packing plan, sorted by length, with one entry per (pattern, length), not per piece."""

    def __init__(self, patterns: list[Pattern]) -> None:
        entries, first_sequence_id = [], 0
        for pattern in patterns:
            offset = 0
            for length, n_copies in pattern.pieces:
                entries.append(
                    (
                        length,
                        first_sequence_id,
                        offset,
                        n_copies,
                        n_copies * pattern.repeats,
                    )
                )
                offset += length * n_copies
            first_sequence_id += pattern.repeats
        self._entries = np.array(sorted(entries), np.int64).reshape(-1, 5)
        self._first_numbers = lengths_to_offsets(self._entries[:, -1])

    def find(self, row_numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up the sequence id and offset of each piece by its row number."""
        entry_idx = (
            np.searchsorted(self._first_numbers, row_numbers.to_numpy(), side="right")
            - 1
        )
        length, first_sequence_id, offset, n_copies, _ = self._entries[entry_idx].T
        repeat_idx, copy_idx = np.divmod(
            row_numbers.to_numpy() - self._first_numbers[entry_idx], n_copies
        )
        return first_sequence_id + repeat_idx, offset + copy_idx * length
