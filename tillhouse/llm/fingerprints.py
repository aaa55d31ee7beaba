"""Document fingerprinting by content-defined chunking, and containment scoring between documents.

A chunk ends where a rolling gear hash of the last 16 bytes falls below a threshold, so an insertion affects only
nearby chunks. The threshold is strict before the target chunk size and loose after it, which keeps sizes close to
the target (Xia et al., 2016).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    hash_spans,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tillhouse.llm.texts import TextBatch, with_computed_columns

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
# The hash has one bit per window byte. This is also the minimum chunk size, so a boundary depends only on its chunk.
_WINDOW_SIZE = 16
# Each chunk is packed into one integer: its digest in the high bits and its length in these low bits.
_LENGTH_MASK = 0xFFF


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks with a target size of ``normal`` bytes and a maximum of four times that."""

    normal: int = 48

    def __post_init__(self) -> None:
        if not 2 * _WINDOW_SIZE <= self.normal <= _LENGTH_MASK // 4:
            raise ValueError(
                f"The normal chunk size is from {2 * _WINDOW_SIZE} to {_LENGTH_MASK // 4} bytes."
            )

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add ``output_col`` with the text's sorted, distinct chunks, each packed as a 52-bit digest and a length.

        Identical texts have identical fingerprints. Null or empty text has an empty fingerprint, and long text is not
        truncated. Rows are processed independently, without a shuffle, and an existing ``output_col`` is replaced.
        """

        def compute_fingerprints(column: pa.Array) -> list[pa.Array]:
            texts = TextBatch.of(column)
            boundaries = self.boundaries(texts)
            chunks = hash_spans(texts.data, boundaries[:-1], np.diff(boundaries)).view(
                np.int64
            ) & ~_LENGTH_MASK | np.diff(boundaries)
            offsets = np.searchsorted(boundaries, texts.offsets)
            chunks = chunks[np.lexsort((chunks, offsets_to_parent_indices(offsets)))]
            run_offsets = find_run_offsets(chunks, offsets_to_parent_indices(offsets))
            return [
                to_list_array(
                    chunks[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)
                )
            ]

        return with_computed_columns(
            docs, text_col, f"`{output_col}` array<long>", compute_fingerprints
        )

    def boundaries(self, texts: TextBatch) -> np.ndarray:
        """Return the byte offsets of all chunks in a batch. Chunks never span multiple texts."""
        hashes = _GEAR_TABLE[texts.data]
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        target_size = self.normal
        max_size = 4 * self.normal
        threshold = (1 << _WINDOW_SIZE) // (self.normal - _WINDOW_SIZE)
        find_strict, find_loose = (
            (hashes < limit).tobytes().find for limit in (threshold // 4, threshold * 4)
        )
        boundaries = [0]
        for start, end in pairwise(texts.offsets.tolist()):
            while start < end:
                boundary = (
                    find_strict(1, start + _WINDOW_SIZE - 1, start + target_size - 1)
                    + 1
                    or find_loose(1, start + target_size - 1, start + max_size) + 1
                    or start + max_size
                )
                start = min(boundary, end)
                boundaries.append(start)
        return np.array(boundaries)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of chunks in fingerprint ``query`` that are also in ``reference``.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    fraction = F.try_divide(
        _total_chunk_length(F.array_intersect(query, reference)),
        _total_chunk_length(query),
    )
    return F.when(
        F.size(query) == 0, (F.size(reference) == 0).cast("double")
    ).otherwise(fraction)


def spelled(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return F.array_join(
        F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
    )


def _total_chunk_length(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )
