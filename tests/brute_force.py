"""Naive single-machine reference implementations of algorithms that SQL cannot express."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable


def distance(a: dict, b: dict) -> float:
    d_lat = a["lat"] - b["lat"]
    d_lon = a["lon"] - b["lon"]
    return math.sqrt(d_lat * d_lat + d_lon * d_lon)


def side_neighbours(cell: tuple) -> list[tuple]:
    row, col = cell
    return [(row + 1, col), (row - 1, col), (row, col + 1), (row, col - 1)]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += adjacency[node]
    return labels


def regions(cells: set[tuple]) -> dict:
    return components(
        (a, b) for a in cells for b in (a, *side_neighbours(a)) if b in cells
    )


def spill_levels(elevation: dict, sources: Iterable[tuple]) -> dict:
    """Return the minimum water level that floods each cell reachable from the sources."""
    levels = {}
    heap = sorted((elevation[cell], cell) for cell in sources)
    while heap:
        level, cell = heapq.heappop(heap)
        if cell not in levels:
            levels[cell] = level
            for neighbour in filter(elevation.__contains__, side_neighbours(cell)):
                heapq.heappush(heap, (max(level, elevation[neighbour]), neighbour))
    return levels


def nearest_origins(edges: list[tuple], origins: Iterable[tuple]) -> dict:
    """Return the minimum (distance, origin) for each node, using Bellman-Ford relaxation."""
    best = {}
    for origin, node in sorted(origins, reverse=True):
        best[node] = (0.0, origin)
    symmetric_edges = edges + [(b, a, length) for a, b, length in edges]
    changed = True
    while changed:
        changed = False
        for a, b, length in symmetric_edges:
            if a in best:
                label = (best[a][0] + length, best[a][1])
                if label < best.get(b, (math.inf,)):
                    best[b], changed = label, True
    return best


def shortest_paths(edges: list[tuple], origins: Iterable[tuple]) -> dict:
    """Return each node's shortest path to an origin, breaking ties by origin, hops and node ids."""
    adjacency, paths = defaultdict(list), {}
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    heap = sorted((0.0, origin, 0, (node,)) for origin, node in origins)
    while heap:
        path_length, origin, hops, path = heapq.heappop(heap)
        if path[0] not in paths:
            paths[path[0]] = path
            for node, length in adjacency[path[0]]:
                heapq.heappush(
                    heap, (path_length + length, origin, hops + 1, (node, *path))
                )
    return paths


def pairs_in_reach(
    places: list[dict], cities: list[dict], max_distance: float
) -> list[tuple]:
    pairs = ((distance(p, c), p["id"], c["id"]) for p in places for c in cities)
    return sorted(pair for pair in pairs if pair[0] <= max_distance)


def nearest_first(
    places: list[dict], cities: list[dict], max_distance: float
) -> list[tuple]:
    """Return greedy nearest-first (place, city, people, distance) rows, with the unassigned last."""
    demand, capacity = (
        {row["id"]: row["population"] for row in rows} for rows in (places, cities)
    )
    assignments = []
    for length, place, city in pairs_in_reach(places, cities, max_distance):
        if assigned := min(demand[place], capacity[city]):
            demand[place] -= assigned
            capacity[city] -= assigned
            assignments.append((place, city, assigned, length))
    return assignments + [
        (place, None, unmet, None) for place, unmet in demand.items() if unmet
    ]


def min_transport_cost(
    places: list[dict], cities: list[dict], max_distance: float, penalty: float
) -> float:
    """Return the optimal transportation problem cost, using successive shortest augmenting paths."""
    dummy_sink = ("nowhere", 0)
    cost = {("place", place["id"]): {dummy_sink: penalty} for place in places}
    for length, place, city in pairs_in_reach(places, cities, max_distance):
        cost["place", place]["city", city] = length
    capacity = {("city", city["id"]): city["population"] for city in cities} | {
        dummy_sink: math.inf
    }
    inflow = defaultdict(lambda: defaultdict(int))
    potential = defaultdict(float)

    def find_augmenting_path(start: tuple) -> list[tuple]:
        distances, heap = {}, [(0.0, [start])]
        while True:
            length, path = heapq.heappop(heap)
            if (node := path[-1]) in distances:
                continue
            distances[node] = length
            if capacity.get(node):
                for visited, visited_distance in distances.items():
                    potential[visited] += visited_distance - length
                return path
            edges = cost.get(node) or {
                p: -cost[p][node] for p, n in inflow[node].items() if n
            }
            for neighbour, edge_cost in edges.items():
                reduced_cost = edge_cost + potential[node] - potential[neighbour]
                heapq.heappush(heap, (length + reduced_cost, [*path, neighbour]))

    for place in places:
        demand = place["population"]
        while demand:
            path = find_augmenting_path(("place", place["id"]))
            reverse_edges = list(zip(path[1::2], path[2::2]))
            flow = min(
                demand,
                capacity[path[-1]],
                *(inflow[dst][src] for dst, src in reverse_edges),
            )
            for src, dst in zip(path[::2], path[1::2]):
                inflow[dst][src] += flow
            for dst, src in reverse_edges:
                inflow[dst][src] -= flow
            capacity[path[-1]] -= flow
            demand -= flow
    return sum(n * cost[src][dst] for dst in inflow for src, n in inflow[dst].items())
