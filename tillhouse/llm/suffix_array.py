"""Find maximal repeats in byte strings using the LCP interval tree of their enhanced suffix array.

The tree is never built. Its nodes are visited bottom-up in one stack-based scan of the longest common prefix (LCP)
array (Abouelhoda, Kurtz and Ohlebusch, 2004). A node's prefix is right-maximal, and it is a maximal repeat if it is
also left-diverse, meaning its occurrences are not all preceded by the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Sentinel for the start of a string or for differing preceding bytes. Treated as unequal to everything, even itself.
LEFT_DIVERSE = -1


class Repeats(NamedTuple):
    """Occurrences grouped by repeat: group offsets, repeat lengths, and each occurrence's string index and start."""

    offsets: np.ndarray
    lengths: np.ndarray
    strings: np.ndarray
    starts: np.ndarray


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, min_length: int) -> Repeats:
    """Return all maximal repeats of at least ``min_length`` bytes, each with all its occurrences.

    The input strings must be short because the suffixes are materialized for sorting.
    """
    counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    string_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
    suffixes = concat_ranges(offsets[:-1], counts)
    prev_bytes = np.where(
        suffixes > offsets[string_idx],
        data[suffixes - 1].astype(np.int16),
        LEFT_DIVERSE,
    )
    candidate_idx = _find_candidate_suffixes(
        hash_windows(data, min_length)[suffixes], prev_bytes
    )
    string_idx = string_idx[candidate_idx]
    suffixes = suffixes[candidate_idx]
    prev_bytes = prev_bytes[candidate_idx]

    order, lcp = _sort_suffixes(data, suffixes, offsets[string_idx + 1] - suffixes)
    intervals = np.array(
        list(
            iter_left_diverse_intervals(
                lcp.tolist(), prev_bytes[order].tolist(), min_length
            )
        ),
        np.int64,
    )
    lengths, first_ranks, last_ranks = intervals.reshape(-1, 3).T
    sizes = last_ranks - first_ranks + 1
    occurrences = order[concat_ranges(first_ranks, sizes)]
    return Repeats(
        lengths_to_offsets(sizes),
        lengths,
        string_idx[occurrences],
        (suffixes - offsets[string_idx])[occurrences],
    )


def iter_left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (depth, first rank, last rank) for every left-diverse LCP interval of depth at least ``min_length``.

    ``lcp[rank]`` is the prefix length a suffix shares with the next, and ``prev_bytes[rank]`` is its preceding byte.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes, strict=True)):
        first_rank = rank
        while depth < stack[-1][0]:
            interval_depth, first_rank, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE and interval_depth >= min_length:
                yield interval_depth, first_rank, rank
        if depth > stack[-1][0]:
            stack.append([depth, first_rank, prev_byte])
        elif prev_byte != stack[-1][2]:
            stack[-1][2] = LEFT_DIVERSE


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each sliding window of ``width`` bytes by repeatedly doubling the window size."""
    hashes = mix64(np.arange(256)).astype(np.uint32)[data]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        combined = hashes[:-step] * (
            mix64(np.array([current_width])).astype(np.uint32) | 1
        )
        combined += hashes[step:]
        hashes = combined
    return hashes


def _find_candidate_suffixes(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes that could start a maximal repeat.

    Prefixes that are unique or always preceded by the same byte are pruned. Hash collisions only add candidates.
    """
    order = np.sort(
        prefix_hashes.astype(np.uint64) << 32
        | np.arange(len(prev_bytes), dtype=np.uint64)
    ).astype(np.uint32)
    group_offsets = find_run_offsets(prefix_hashes[order])
    prev_bytes = prev_bytes[order]
    min_prev = np.minimum.reduceat(prev_bytes, group_offsets[:-1])
    max_prev = np.maximum.reduceat(prev_bytes, group_offsets[:-1])
    sizes = np.diff(group_offsets)
    return order[
        np.repeat(
            (sizes > 1) & ((min_prev != max_prev) | (min_prev == LEFT_DIVERSE)), sizes
        )
    ]


def _sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and the LCP length of each sorted suffix with the next."""
    width = int(lengths.max(initial=0)) + 1
    padded = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[suffixes]
    padded[np.arange(width) >= lengths[:, None]] = 0
    # Padding is indistinguishable from zero bytes, so break ties by length, shortest first.
    order = np.lexsort((lengths, padded.view(f"S{width}")[:, 0]))
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(mismatches.argmax(1), np.minimum(lengths[1:], lengths[:-1]))
    return order, lcp
