"""Word shingles and their parity sketches.

A parity sketch XORs the hash of each set element into a bucket selected by that hash. Elements common to two sets
cancel out and every other element changes one bucket, so the Hamming distance between two sketches never exceeds
the size of the sets' symmetric difference. Buckets are 64-bit segments when sketches are joined, and single bits
when they are compared.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from tillhouse.llm.texts import TextBatch

# Size bands run from one power of two to the next, except that all sizes below 2 ** (_MIN_BAND + 1) share a band.
_MIN_BAND = 4
_BITS_PER_SHINGLE = 2


def build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``width``-word shingles, and the per-text offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes, offsets = texts.word_hashes()
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += padded[step:]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = mix64(
        hashes[
            concat_ranges(offsets[:-1] + np.arange(len(counts)) * (width - 1), counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    run_offsets = find_run_offsets(shingles, offsets_to_parent_indices(offsets))
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


class Segments(NamedTuple):
    """Join keys for a batch of sketches, with each sketch's offset, set index and number of keys to probe."""

    keys: np.ndarray
    offsets: np.ndarray
    sets: np.ndarray
    needed: np.ndarray

    def shared(self, key_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-unique keys among each sketch's ``needed`` rarest keys, and the set index of each.

        This is prefix filtering. Similar sets differ in fewer than ``needed`` segments, so by the pigeonhole
        principle their first common key, ordered by ``key_counts`` and then by key, is in both prefixes.
        """
        remaining = self.needed - segment_sums(key_counts == 1, self.offsets)
        sketch_idx = offsets_to_parent_indices(self.offsets)
        candidate_idx = np.flatnonzero((key_counts > 1) & (remaining[sketch_idx] > 0))
        candidate_idx = candidate_idx[
            np.lexsort(
                (
                    self.keys[candidate_idx],
                    key_counts[candidate_idx],
                    sketch_idx[candidate_idx],
                )
            )
        ]
        ranks = concat_ranges(0, np.diff(find_run_offsets(sketch_idx[candidate_idx])))
        selected_idx = candidate_idx[ranks < remaining[sketch_idx[candidate_idx]]]
        return self.keys[selected_idx], self.sets[sketch_idx[selected_idx]]


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar when 100 * intersection >= ``percent`` * union."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("A similarity is a percentage above 0.")

    def segments(self, shingles: np.ndarray, offsets: np.ndarray) -> Segments:
        """Sketch each set once per size band, from the band of its smallest possible match up to its own."""
        sizes = np.diff(offsets)
        min_bands = _get_size_band(-(-sizes * self.percent // 100))
        max_bands = _get_size_band(sizes)
        n_bands = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        set_idx = offsets_to_parent_indices(lengths_to_offsets(n_bands))
        bands = concat_ranges(min_bands, n_bands)
        # A pair is joined in the band of its smaller set, which bounds the symmetric difference.
        band_limits = 2 << bands
        prefix_lengths = (
            self._most_different(np.minimum(sizes[set_idx], band_limits)) + 1
        )
        widths = 3 * (self._most_different(band_limits) + 1)

        sketch_offsets = lengths_to_offsets(widths)
        sketch_idx = offsets_to_parent_indices(lengths_to_offsets(sizes[set_idx]))
        elements = shingles[concat_ranges(offsets[set_idx], sizes[set_idx])]
        values = np.zeros(sketch_offsets[-1], np.uint64)
        np.bitwise_xor.at(
            values,
            sketch_offsets[sketch_idx]
            + ((elements >> 33).astype(np.int64) * widths[sketch_idx] >> 31),
            elements,
        )

        # Empty segments match nearly everything, so they rank last and are only emitted to fill a short prefix.
        selected = values != 0
        for sparse_idx in np.flatnonzero(
            segment_sums(selected, sketch_offsets) < prefix_lengths
        ):
            sketch_mask = selected[
                sketch_offsets[sparse_idx] : sketch_offsets[sparse_idx + 1]
            ]
            sketch_mask[
                np.flatnonzero(~sketch_mask)[
                    : prefix_lengths[sparse_idx] - sketch_mask.sum()
                ]
            ] = True
        selected = np.flatnonzero(selected)
        key_offsets = np.searchsorted(selected, sketch_offsets)
        sketch_idx = offsets_to_parent_indices(key_offsets)
        positions = (
            selected - sketch_offsets[sketch_idx] << 6 | bands[sketch_idx]
        ).astype(np.uint64)
        return Segments(
            mix64(values[selected] + positions * GOLDEN_RATIO_64),
            key_offsets,
            set_idx,
            prefix_lengths,
        )

    def most_apart(self, sizes: np.ndarray, other_size: int) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes are still similar."""
        return (sizes + other_size) * (100 - self.percent) // (100 + self.percent)

    def _most_different(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent


class SketchedSets:
    """A batch of non-empty shingle sets, each with a bit sketch."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, threshold: JaccardThreshold
    ) -> None:
        self._sets = np.split(shingles, offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        width = _BITS_PER_SHINGLE * len(shingles) // (64 * len(self._sizes)) + 1
        bits = np.zeros(len(self._sizes) * width, np.uint64)
        word_idx = offsets_to_parent_indices(offsets) * width + (
            (shingles >> 32) * width >> 32
        ).astype(np.int64)
        np.bitwise_xor.at(bits, word_idx, np.uint64(1) << (shingles & 63))
        self._bits = bits.reshape(-1, width)

    def candidates(self, query_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the Hamming distance and size filters for the query set, nearest first."""
        distances = np.bitwise_count(
            self._bits[candidate_idx] ^ self._bits[query_idx]
        ).sum(1, dtype=np.int64)
        lower_bounds = np.maximum(
            distances, np.abs(self._sizes[candidate_idx] - self._sizes[query_idx])
        )
        may_match = lower_bounds <= self._threshold.most_apart(
            self._sizes[candidate_idx], self._sizes[query_idx]
        )
        return candidate_idx[may_match][np.argsort(distances[may_match], kind="stable")]

    def similar(self, query_idx: int, candidate_idx: int) -> bool:
        """Check whether the exact Jaccard similarity of a candidate pair meets the threshold."""
        intersection = len(
            np.intersect1d(
                self._sets[query_idx], self._sets[candidate_idx], assume_unique=True
            )
        )
        union = int(self._sizes[query_idx] + self._sizes[candidate_idx]) - intersection
        return 100 * intersection >= self._threshold.percent * union


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1].astype(np.int64) - 1, _MIN_BAND)
