"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The plan lists which lengths are packed together and how often. Its size depends only on the sequence length.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

_PRICING_PASSES = 24
_DESCENT_STEPS = 40


class Pattern(NamedTuple):
    """A packing pattern: ``pieces`` holds (length, count) pairs, and ``repeats`` is how many sequences use it."""

    pieces: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that use exactly ``histogram[n]`` pieces of each length n.

    The last histogram index is the sequence length. Three-piece patterns can exhaust the short pieces needed to pair
    with long ones, so a plan is also fitted at depth two and the one with fewer sequences is returned.
    """
    plans = (_plan_at_depth(histogram, depth) for depth in (3, 2))
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def fit_repeats(histogram: np.ndarray, depth: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Return full patterns of up to ``depth`` <= 3 lengths and non-negative repeat counts fitted to ``histogram``.

    Uses column generation, since few of the capacity**2 / 12 patterns are needed. Each pass groups patterns by their
    longest piece and adds the one that most reduces the squared error in each group to the active set. It then runs
    gradient descent on the active set and drops patterns whose count ends at zero.
    """
    capacity = len(histogram) - 1
    triples = _enumerate_full_patterns(histogram > 0, depth)
    repeats = np.zeros(len(triples))
    for _ in range(_PRICING_PASSES):
        active = np.flatnonzero(repeats)
        residual = histogram - _count_pieces_by_length(
            triples[active], repeats[active], capacity
        )
        gain = _sum_per_pattern(residual, triples)
        best_gain = np.zeros(capacity + 1)
        np.maximum.at(best_gain, triples[:, 0], gain)
        candidates = np.flatnonzero((gain > 0) & (gain == best_gain[triples[:, 0]]))
        active = np.union1d(
            active, candidates[np.unique(triples[candidates, 0], return_index=True)[1]]
        )
        repeats[active] = _run_gradient_descent(
            triples[active], repeats[active], histogram
        )
    return triples[repeats > 0], repeats[repeats > 0]


def pack_residuals(histogram: list[int]) -> list[Pattern]:
    """Pack with best-fit decreasing, processing groups of identical sequences rather than individual pieces."""
    capacity = len(histogram) - 1
    by_free_space: defaultdict[int, list[Pattern]] = defaultdict(
        list, {capacity: [Pattern((), sum(histogram))]}
    )
    for length in range(capacity, 0, -1):
        remaining, free_space = histogram[length], length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            pieces, repeats = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // copies)
            by_free_space[free_space - copies * length].append(
                Pattern((*pieces, (length, copies)), n_filled)
            )
            if n_filled < repeats:
                by_free_space[free_space].append(Pattern(pieces, repeats - n_filled))
            remaining -= copies * n_filled
    return [
        pattern
        for patterns in by_free_space.values()
        for pattern in patterns
        if pattern.pieces
    ]


def _plan_at_depth(histogram: np.ndarray, depth: int) -> list[Pattern]:
    """Round the fitted counts, longest pieces first and capped by availability, then pack the rest with best fit."""
    triples, fitted_repeats = fit_repeats(histogram, depth)
    remaining, patterns = histogram.tolist(), []
    for idx in np.lexsort((-fitted_repeats, -triples[:, 0])):
        pieces = Counter(filter(None, triples[idx].tolist()))
        repeats = min(
            round(fitted_repeats[idx]),
            *(remaining[length] // copies for length, copies in pieces.items())
        )
        if repeats:
            patterns.append(Pattern(tuple(pieces.items()), repeats))
            for length, copies in pieces.items():
                remaining[length] -= copies * repeats
    return patterns + pack_residuals(remaining)


def _enumerate_full_patterns(is_present: np.ndarray, depth: int) -> np.ndarray:
    """Return all ways to fill a sequence with up to ``depth`` available lengths, as zero-padded descending triples."""
    capacity = len(is_present) - 1
    is_usable = np.concatenate([[True], is_present[1:]])
    triples = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(is_present):
        remaining = capacity - first
        second = np.arange(-(-remaining // 2), min(first, remaining) + 1)
        second = second[is_usable[second] & is_usable[remaining - second]]
        triples.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    triples = np.concatenate(triples)
    return np.asfortranarray(triples[np.count_nonzero(triples, axis=1) <= depth])


def _run_gradient_descent(
    triples: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size for each pattern."""
    capacity = len(histogram) - 1
    step_sizes = 1 / _sum_per_pattern(
        _count_pieces_by_length(triples, np.ones(len(triples)), capacity), triples
    )
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        residual = histogram - _count_pieces_by_length(triples, lookahead, capacity)
        updated = np.maximum(
            lookahead + step_sizes * _sum_per_pattern(residual, triples), 0
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _count_pieces_by_length(
    triples: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    counts = sum(np.bincount(lengths, repeats, capacity + 1) for lengths in triples.T)
    counts[0] = 0
    return counts


def _sum_per_pattern(values_by_length: np.ndarray, triples: np.ndarray) -> np.ndarray:
    return sum(values_by_length[lengths] for lengths in triples.T)
