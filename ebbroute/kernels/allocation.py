"""Greedy allocation of people from one block of places to nearby cities, nearest pair first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PLACE_BATCH_SIZE = 128


def iter_distance_batches(
    places: np.ndarray, cities: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, nearby city indices, distance matrix) for each batch of places.

    Each input row holds a latitude and longitude. Two optional columns give the half-extents of a
    bounding box, in which case distances are measured to its farthest corner. Distances greater
    than `radius` are set to infinity.
    """
    for start in range(0, len(places), _PLACE_BATCH_SIZE):
        batch = places[start : start + _PLACE_BATCH_SIZE]
        gaps = np.maximum(
            batch[:, :2].min(0) - cities[:, :2], cities[:, :2] - batch[:, :2].max(0)
        )
        if len(nearby := np.flatnonzero((gaps <= radius).all(axis=1))):
            deltas = [batch[:, axis, None] - cities[nearby, axis] for axis in (0, 1)]
            if batch[:, 2:].any() or cities[nearby, 2:].any():
                deltas = [
                    abs(deltas[a]) + batch[:, 2 + a, None] + cities[nearby, 2 + a]
                    for a in (0, 1)
                ]
            distances = np.sqrt(deltas[0] * deltas[0] + deltas[1] * deltas[1])
            distances[distances > radius] = np.inf
            yield slice(start, start + len(batch)), nearby, distances


def admit_claims(
    city: np.ndarray, amount: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the amount admitted per claim and a mask of the claims that fill a city to capacity.

    Claims must be sorted by city, then by priority.
    """
    offsets = np.cumsum(amount) - amount
    available = capacity[city] - (offsets - offsets[np.searchsorted(city, city)])
    return available.clip(0, amount), (available > 0) & (available <= amount)


def allocate_nearest_first(
    places: dict[str, np.ndarray],
    cities: dict[str, np.ndarray],
    claims: list[np.ndarray],
    radius: float,
) -> list[np.ndarray]:
    """Extend `claims` (place, city, distance, amount) until no more people can be assigned.

    `places` has `site`, `id` and `people` arrays. `cities` is sorted by id and has `site`, `room`
    (capacity) and a cutoff (`last_distance`, `last_id`) at or beyond which new claims are rejected.
    Unassigned people claim the nearest eligible city, and a city over capacity evicts its farthest
    claims.
    """
    ids, capacity = places["id"], cities["room"]
    cutoff_dist = cities["last_distance"].copy()
    cutoff_id = cities["last_id"].copy()
    unassigned = places["people"].copy()
    np.subtract.at(unassigned, claims[0], claims[3])
    while len(active := np.flatnonzero(unassigned)):
        nearest, min_dist = np.zeros(len(active), np.int64), np.full(
            len(active), np.inf
        )
        for rows, nearby, distances in iter_distance_batches(
            places["site"][active], cities["site"], radius
        ):
            ties = (distances == cutoff_dist[nearby]) & (
                ids[active[rows], None] >= cutoff_id[nearby]
            )
            distances[ties | (distances > cutoff_dist[nearby])] = np.inf
            nearest[rows], min_dist[rows] = nearby[
                distances.argmin(axis=1)
            ], distances.min(axis=1)
        new_claims = (
            col[min_dist < np.inf]
            for col in (active, nearest, min_dist, unassigned[active])
        )
        claims = place, city, distance, amount = [*map(np.append, claims, new_claims)]
        unassigned[active] = 0

        order = np.flatnonzero(np.isin(city, nearest))
        order = order[np.lexsort((ids[place[order]], distance[order], city[order]))]
        admitted, is_last = admit_claims(city[order], amount[order], capacity)
        last = order[is_last]
        cutoff_dist[city[last]], cutoff_id[city[last]] = (
            distance[last],
            ids[place[last]],
        )
        np.add.at(unassigned, place[order], amount[order] - admitted)
        amount[order] = admitted
        claims = [col[amount > 0] for col in claims]
    return claims
