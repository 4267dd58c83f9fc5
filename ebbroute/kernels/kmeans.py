"""Weighted k-means on a bounded summary of points."""

from __future__ import annotations

import numpy as np

_NUM_INITS = 4
_MAX_ITERATIONS = 100


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(centres[axis], points[axis]) ** 2
        for axis in range(len(points))
    )


def _run_kmeans_once(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple:
    """Run Lloyd's algorithm with k-means++ initialisation and return (inertia, centres)."""
    rng = np.random.default_rng(seed)
    sampling_weights = weights
    selected = []
    while len(selected) < k and sampling_weights.sum() > 0:
        selected.append(
            rng.choice(len(weights), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[:, selected]
        ).min(axis=0)
    centres = points[:, selected]
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=0)
        weight_sums = np.bincount(labels, weights)
        sums = np.array([np.bincount(labels, weights * coords) for coords in points])
        previous = centres
        centres = sums[:, weight_sums > 0] / weight_sums[weight_sums > 0]
        if np.array_equal(previous, centres):
            break
    return (weights * _squared_distances(points, centres).min(axis=0)).sum(), centres


def fit_weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to `k` cluster centres from the best of several seeded runs.

    Both `points` and the result have one row per dimension.
    """
    runs = (_run_kmeans_once(points, weights, k, seed) for seed in range(_NUM_INITS))
    return min(runs, key=lambda run: run[0])[1]
