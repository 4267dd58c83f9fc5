"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds pseudorandom points ("darts") in a weight-by-rank plane. A dart hits a
weighted set if its position on the weight axis is below the element's weight. Each dart maps to one
signature coordinate, which stores the lowest-ranked hit. The probability that two sets match in a
coordinate equals their weighted Jaccard similarity.

Only the lowest ranks are evaluated, so a set of total weight w needs about w + k ln k darts for
k coordinates, whereas classic MinHash computes k hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from ebbroute.llm.arrays import combine_hashes, concat_ranges

_EMPTY_SLOT = np.iinfo(np.uint64).max
_RANK_BITS = np.uint64(40)
_COUNT_BITS = 16


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table that maps uniform random bits to Poisson(1) counts."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**_COUNT_BITS) + 0.5) / 2**_COUNT_BITS)


class DartMinHasher:
    """Computes weighted MinHash signatures of a fixed length."""

    def __init__(self, coordinates: int):
        self.coordinates = coordinates
        self.volley = math.ceil(coordinates * (math.log(coordinates) + 1))
        self._darts_in_region = _build_poisson_table().astype(np.uint8)

    def signatures(
        self, elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one signature row per set of distinct element hashes with positive weights."""
        num_sets = len(offsets) - 1
        strip_counts = np.ceil(weights).astype(np.int64)
        element_idx = np.repeat(np.arange(len(elements)), strip_counts)
        weight_offsets = concat_ranges(0, strip_counts)
        strip_hashes = combine_hashes(elements[element_idx], weight_offsets)
        residual_weights = weights[element_idx] - weight_offsets
        set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))[element_idx]
        ranks_per_round = -(
            -self.volley // np.maximum(np.bincount(set_ids, minlength=num_sets), 1)
        )

        min_ranks = np.full((num_sets, self.coordinates), _EMPTY_SLOT)
        num_rounds = 0
        while len(strip_hashes):
            self._throw(
                min_ranks,
                strip_hashes,
                residual_weights,
                set_ids,
                num_rounds * ranks_per_round[set_ids],
                ranks_per_round[set_ids],
            )
            unfinished = (min_ranks == _EMPTY_SLOT).any(axis=1)[set_ids]
            strip_hashes = strip_hashes[unfinished]
            residual_weights = residual_weights[unfinished]
            set_ids = set_ids[unfinished]
            num_rounds += 1
        return min_ranks

    def _throw(
        self,
        min_ranks: np.ndarray,
        strip_hashes: np.ndarray,
        residual_weights: np.ndarray,
        set_ids: np.ndarray,
        start_ranks: np.ndarray,
        rank_counts: np.ndarray,
    ) -> None:
        """Update `min_ranks` in place from the darts in each unit-weight strip's rank range."""
        strip_idx = np.repeat(np.arange(len(strip_hashes)), rank_counts)
        ranks = concat_ranges(start_ranks, rank_counts)
        region_hashes = combine_hashes(strip_hashes[strip_idx], ranks)
        dart_counts = self._darts_in_region[
            (region_hashes >> np.uint64(64 - _COUNT_BITS)).view(np.int64)
        ]
        for dart_idx in range(dart_counts.max()):
            region_idx = np.flatnonzero(dart_counts > dart_idx)
            darts = combine_hashes(region_hashes[region_idx], dart_idx)
            if residual_weights.min() < 1:
                hits = (
                    combine_hashes(darts, 0) / 2.0**64
                    < residual_weights[strip_idx[region_idx]]
                )
                darts, region_idx = darts[hits], region_idx[hits]
            coordinate = (darts >> _RANK_BITS) * np.uint64(
                self.coordinates
            ) >> 64 - _RANK_BITS
            flat_idx = set_ids[
                strip_idx[region_idx]
            ] * self.coordinates + coordinate.view(np.int64)
            fraction = darts & (np.uint64(1) << _RANK_BITS) - np.uint64(1)
            np.minimum.at(
                min_ranks.ravel(),
                flat_idx,
                ranks[region_idx].view(np.uint64) << _RANK_BITS | fraction,
            )
