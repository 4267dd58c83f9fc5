"""Build a sequence packing plan from a histogram of piece lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021): short
patterns of lengths that fill a sequence exactly are fitted to the histogram by non-negative least
squares (NNLS). Their repeat counts are rounded, and the residual is packed by best-fit decreasing.
Time and memory depend on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The (piece length, piece count) pairs that make up one sequence.
Pattern = tuple[tuple[int, int], ...]

_VARIANTS = 6
_FIT_STEPS = 60
_PATTERN_KEEP_FRACTION = 0.7


def enumerate_patterns(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return zero-padded rows of up to `depth` lengths that fill a sequence exactly.

    Exhaustive enumeration is infeasible, so a few patterns are sampled for each starting length
    and depth. Intermediate lengths are drawn at uniformly random quantiles of the pieces that
    still fit, and the final length fills the remaining capacity.
    """
    capacity = len(histogram) - 1
    cum_counts = np.cumsum(histogram)
    first_lengths = np.repeat(np.flatnonzero(histogram), _VARIANTS)
    quantiles = np.random.default_rng(0).random((depth, len(first_lengths)))
    partial = np.zeros((len(first_lengths), depth), np.int64)
    partial[:, 0] = first_lengths
    candidates = [partial[first_lengths == capacity]]
    for slot in range(1, depth):
        free_space = capacity - partial.sum(axis=1)
        partial[:, slot] = free_space
        candidates.append(partial[histogram[free_space] > 0])
        sampled_lengths = np.searchsorted(
            cum_counts, quantiles[slot] * cum_counts[free_space], side="right"
        )
        partial[:, slot] = np.where(cum_counts[free_space] > 0, sampled_lengths, 0)
    return np.unique(np.sort(np.concatenate(candidates), axis=1), axis=0)


def solve_nnls(
    patterns: np.ndarray, histogram: np.ndarray, initial_repeats: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Uses projected gradient descent with Nesterov momentum. The error for each length is weighted
    by the inverse of its count, so that common lengths do not dominate rare ones.
    """

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, repeats[pattern_idx], len(histogram))

    def gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            pattern_idx, (errors / np.maximum(histogram, 1))[lengths], len(patterns)
        )

    pattern_idx = np.nonzero(patterns)[0]
    lengths = patterns[patterns > 0]
    step_size = 1 / gradient(count_pieces(np.ones(len(patterns))))
    repeats = lookahead = initial_repeats
    for iteration in range(_FIT_STEPS):
        updated = np.maximum(
            lookahead - step_size * gradient(count_pieces(lookahead) - histogram), 0
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def fit_patterns(
    histogram: np.ndarray, depth: int
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return repeat counts for patterns that fill a sequence exactly, and the residual histogram.

    Rounding error is large when the solution is spread over many patterns, so the least used ones
    are pruned and the rest refitted until only a few remain per length.
    """
    patterns = enumerate_patterns(histogram, depth)
    repeats = solve_nnls(patterns, histogram, np.zeros(len(patterns)))
    while len(patterns) > 2 * np.count_nonzero(histogram):
        top_idx = np.argsort(-repeats, kind="stable")[
            : int(len(patterns) * _PATTERN_KEEP_FRACTION)
        ]
        patterns = patterns[top_idx]
        repeats = solve_nnls(patterns, histogram, repeats[top_idx])

    plan, residual = Counter(), histogram.tolist()
    for row in np.argsort(-repeats, kind="stable"):
        required = Counter(filter(None, patterns[row, ::-1].tolist()))
        rounded = round(repeats[row])
        if n_sequences := min(
            rounded, *(residual[length] // count for length, count in required.items())
        ):
            plan[tuple(required.items())] = n_sequences
            for length, count in required.items():
                residual[length] -= count * n_sequences
    return plan, np.array(residual)


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces in decreasing length order, each into the fullest sequence that can hold it.

    Sequences with the same pattern are processed as one (free space, pattern, count) group.
    """
    capacity, groups = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_sequences,
                ),
            )
            if pattern and n_sequences < count:
                insort(groups, (free_space, pattern, count - n_sequences))
            remaining -= per_sequence * n_sequences
    plan = Counter()
    for _, pattern, count in groups:
        plan[pattern] += count
    return plan


def plan_sequences(histogram: np.ndarray, depth: int) -> Counter[Pattern]:
    """Return sequence counts per pattern that pack exactly `histogram[n]` pieces of each length n."""
    plan, residual = fit_patterns(histogram, depth)
    return plan + pack_best_fit_decreasing(residual)
