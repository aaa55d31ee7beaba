"""NumPy utilities for ragged arrays: many short sequences in one flat array, delimited by ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty. For boolean input, count the true values."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode byte strings, returning the codes and the distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each 64-bit hash."""
    # np.sort is several times faster than np.argsort, so pack each index into the low bits of its hash.
    # The resulting order is correct unless two hashes differ only in those bits.
    bits = len(hashes).bit_length()
    order = (
        np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)).view(
            np.int64
        )
        & (1 << bits) - 1
    )
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        return np.unique(hashes, return_inverse=True)[1]
    ranks = np.zeros(len(hashes), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_hashes[1:] != sorted_hashes[:-1])
    return ranks


def to_dense_ids(values: np.ndarray) -> np.ndarray:
    """Map integers to contiguous zero-based ids, one per distinct value."""
    return dense_ranks(values.astype(np.uint64) * GOLDEN_RATIO_64)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times it occurs in the integer array ``values``."""
    ids = to_dense_ids(values)
    return np.bincount(ids)[ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    words = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, counts)
    offsets = concat_ranges(1, counts) * 8
    tail_words = (
        words[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_words) + offsets.astype(np.uint64)), lengths_to_offsets(counts)
    )
    return mix64(hashes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence's raw bytes into an Arrow binary value, which avoids per-element overhead in Spark."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into ``dtype`` values and their offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_binary_array`, but varint-encode non-negative integers so that values below 128 take one byte."""
    widths = np.ones(len(counts), np.int64)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        pending = np.flatnonzero(counts > 127)
        data[positions] = counts & 127
        data[positions[pending]] |= 128
        counts = counts[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`encode_varints` into a flat integer array."""
    data, _ = from_binary_array(column)
    last_positions = np.flatnonzero(data < 128)
    counts = data[last_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_positions - 1] > 127)
    step = 1
    while len(pending):
        counts[pending] = (
            counts[pending] << 7 | data[last_positions[pending] - step] & 127
        )
        step += 1
        pending = pending[data[last_positions[pending] - step] > 127]
    return counts


def as_byte_planes(counts: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes, least significant first, omitting trailing all-zero planes."""
    shifts = range(0, int(counts.max(initial=0)).bit_length(), 8)
    return b"".join((counts >> shift).astype(np.uint8).tobytes() for shift in shifts)


def from_byte_planes(planes: bytes, length: int) -> np.ndarray:
    """Decode ``length`` integers from the output of :func:`as_byte_planes`."""
    counts = np.zeros(length, np.int64)
    for plane in np.frombuffer(planes, np.uint8).reshape(-1, length)[::-1]:
        counts <<= 8
        counts |= plane
    return counts
