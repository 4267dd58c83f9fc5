"""Compare terrain connectivity and road network jobs with single-machine reference searches."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

from ebbroute.exposure.roads import (
    road_closing_levels,
    road_cut_off_places,
    road_evacuation_distances,
    road_segment_loads,
)
from ebbroute.terrain.flooding import dry_islands, flood_onset_level, flood_zones
from tests import brute_force
from tests.comparing import assert_same_rows, reference_rows


def get_grid_cell(place):
    return int(place["lat"] * 256 // 1), int(place["lon"] * 256 // 1)


def get_expected_terrain_grid(tables):
    return {
        (cell["cell_row"], cell["cell_col"]): cell
        for cell in reference_rows("terrain_grid", tables)
    }


def find_nearest_road_nodes(places, segments):
    nodes = {
        s[e]: {"lat": s[f"{e}_lat"], "lon": s[f"{e}_lon"]}
        for s in segments
        for e in "ab"
    }
    return {
        p["id"]: min(
            nodes, key=lambda n: (brute_force.distance(p, nodes[n]), n), default=None
        )
        for p in places
    }


def test_flood_zones(spark, tables):
    grid = get_expected_terrain_grid(tables)
    zone_by_cell = brute_force.regions(
        {cell for cell, row in grid.items() if row["elevation"] <= 12}
    )
    zone_elevations = defaultdict(list)
    populations = defaultdict(list)
    for cell, zone in zone_by_cell.items():
        zone_elevations[zone].append(grid[cell]["elevation"])
    for place in reference_rows("place_register", tables):
        if place["unsafe"]:
            populations[zone_by_cell[get_grid_cell(place)]].append(
                place["population"] or 0
            )
    expected = [
        (
            *zone,
            len(elevations),
            min(elevations),
            len(populations[zone]),
            sum(populations[zone]),
        )
        for zone, elevations in zone_elevations.items()
    ]
    assert_same_rows(flood_zones(spark, tables), expected)


def test_dry_islands(spark, tables):
    grid = get_expected_terrain_grid(tables)
    island_by_cell = brute_force.regions(
        {cell for cell, row in grid.items() if row["elevation"] > 12}
    )
    island_elevations = defaultdict(list)
    places = defaultdict(list)
    for cell, island in island_by_cell.items():
        island_elevations[island].append(grid[cell]["elevation"])
    for place in reference_rows("place_register", tables):
        places[island_by_cell.get(get_grid_cell(place))].append(place)
    expected = []
    for island, elevations in island_elevations.items():
        if populations := [
            p["population"] or 0 for p in places[island] if p["place_class"] != "other"
        ]:
            cities = sum(p["safe_city"] for p in places[island])
            harbours = sum(p["harbour"] for p in places[island])
            stats = (
                len(populations),
                sum(populations),
                cities,
                harbours,
                not cities and not harbours,
            )
            expected.append((*island, len(elevations), max(elevations), *stats))
    assert_same_rows(dry_islands(spark, tables), expected)


def test_flood_onset_level(spark, tables):
    grid = get_expected_terrain_grid(tables)
    sea_cells = [
        cell
        for cell, row in grid.items()
        if row["min_elevation"] == row["max_elevation"] == 0
    ]
    levels = brute_force.spill_levels(
        {cell: row["elevation"] for cell, row in grid.items()}, sea_cells
    )
    expected = [
        (
            p["id"],
            elevation,
            levels.get(get_grid_cell(p)),
            elevation <= 12 < levels.get(get_grid_cell(p), 13),
        )
        for p in reference_rows("place_register", tables)
        if (elevation := p["elevation"]) is not None
    ]
    assert_same_rows(flood_onset_level(spark, tables), expected)


def test_road_evacuation_distances(spark, tables):
    segments = reference_rows("road_segments", tables)
    places = [
        p
        for p in reference_rows("place_register", tables)
        if p["unsafe"] or p["safe_city"]
    ]
    entry_nodes = find_nearest_road_nodes(places, segments)
    nearest = brute_force.nearest_origins(
        [(s["a"], s["b"], s["length"]) for s in segments],
        [(p["id"], entry_nodes[p["id"]]) for p in places if p["safe_city"]],
    )
    expected = [
        (
            p["id"],
            entry_nodes[p["id"]],
            *reversed(nearest.get(entry_nodes[p["id"]], (None, None))),
        )
        for p in places
        if p["unsafe"]
    ]
    assert_same_rows(road_evacuation_distances(spark, tables), expected)


def test_road_cut_off_places(spark, tables):
    segments = reference_rows("road_segments", tables)
    register = reference_rows("place_register", tables)
    dry_places = [
        p
        for p in register
        if p["place_class"] != "other" and (p["elevation"] or 0) > 12
    ]
    entry_nodes = find_nearest_road_nodes(dry_places, segments)
    node_components = brute_force.components(
        (s["a"], s["b"]) for s in segments if not s["flooded"]
    )
    place_components = {
        p: node_components.get(node, node) for p, node in entry_nodes.items()
    }
    city_counts = Counter(
        place_components[p["id"]] for p in dry_places if p["safe_city"]
    )
    expected = [
        (p, entry_nodes[p], c, city_counts[c], city_counts[c] == 0)
        for p, c in place_components.items()
    ]
    assert_same_rows(road_cut_off_places(spark, tables), expected)


def test_road_segment_loads(spark, tables):
    segments = reference_rows("road_segments", tables)
    places = [
        p
        for p in reference_rows("place_register", tables)
        if p["unsafe"] or p["safe_city"]
    ]
    entry_nodes = find_nearest_road_nodes(places, segments)
    paths = brute_force.shortest_paths(
        [(s["a"], s["b"], s["length"]) for s in segments],
        [(p["id"], entry_nodes[p["id"]]) for p in places if p["safe_city"]],
    )
    roads = defaultdict(list)
    edge_loads = defaultdict(list)
    for s in segments:
        roads[frozenset((s["a"], s["b"]))].append((s["id"], s["length"]))
    for place in places:
        for edge in pairwise(paths.get(entry_nodes[place["id"]], ())):
            edge_loads[edge].append(place["population"] or 0)
    expected = [
        (*e, *min(roads[frozenset(e)]), len(loads), sum(loads))
        for e, loads in edge_loads.items()
    ]
    assert_same_rows(road_segment_loads(spark, tables), expected)


def test_road_closing_levels(spark, tables):
    segments = reference_rows("road_segments", tables)
    grid = get_expected_terrain_grid(tables)
    places = [
        p
        for p in reference_rows("place_register", tables)
        if p["unsafe"] or p["safe_city"]
    ]
    entry_nodes = find_nearest_road_nodes(places, segments)
    elevations = {}
    adjacency = defaultdict(list)
    for s in segments:
        for src, dst in ("ab", "ba"):
            cell = get_grid_cell({"lat": s[f"{src}_lat"], "lon": s[f"{src}_lon"]})
            elevations[s[src]] = grid[cell]["elevation"] if cell in grid else math.inf
            adjacency[s[src]].append(s[dst])
    bottlenecks = {}
    queue = [(entry_nodes[p["id"]], math.inf) for p in places if p["safe_city"]]
    for node, candidate_level in queue:
        if (level := min(candidate_level, elevations[node])) > bottlenecks.get(
            node, -math.inf
        ):
            bottlenecks[node] = level
            queue += [(neighbour, level) for neighbour in adjacency[node]]
    expected = []
    for place in (p for p in places if p["unsafe"]):
        level = bottlenecks.get(node := entry_nodes[place["id"]], math.inf)
        closing_level = None if level == math.inf else level
        elevation = place["elevation"]
        expected.append(
            (
                place["id"],
                elevation,
                node,
                node in bottlenecks,
                closing_level,
                level < elevation,
            )
        )
    assert_same_rows(road_closing_levels(spark, tables), expected)
