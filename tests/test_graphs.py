"""Test graph and raster operators on inputs that span many blocks and tiles."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, isnotnull, when

from ebbroute.operators import graphs, hierarchy
from ebbroute.operators.graphs import (
    connected_components,
    nearest_origins,
    transitive_closure,
    shortest_path_forest,
)
from ebbroute.operators.hierarchy import reachable_totals, subtree_totals
from ebbroute.operators.raster import (
    CORNER_OFFSETS,
    SIDE_OFFSETS,
    node_to_cell,
    neighbourhoods,
    spill_levels,
    with_regions,
)
from ebbroute.workspace import BLOCK_ROWS_CONF, stage_table
from tests import brute_force
from tests.comparing import assert_same_rows

EDGE_SCHEMA = "a bigint, b bigint, length double, lat double, lon double"


def generate_road_edges(seed, size=16):
    """Generate a partial lattice with shuffled node ids, a hub, a self-loop and parallel edges."""
    rng = random.Random(seed)
    points = [(row, col) for row in range(size) for col in range(size)]
    ids = dict(zip(points, rng.sample(range(-500, 500), len(points))))
    edges = [
        (ids[src], ids[dst], float(rng.randrange(4)), *map(float, src))
        for src in points
        for dst in brute_force.side_neighbours(src)
        if dst in ids and rng.random() < 0.33
    ]
    hub_edges = [(ids[0, 0], 1000 + i, 1.0, 0.0, 0.0) for i in range(150)]
    return [*edges, *hub_edges, (2000, 2000, 1.0, 5.0, 5.0)], list(ids.values())


def generate_elevation_grid(seed, size=20):
    rng = random.Random(seed)
    cells = [(row, col) for row in range(-size, size) for col in range(-size, size)]
    return {cell: float(rng.randrange(-3, 30)) for cell in cells if rng.random() < 0.65}


def test_connected_components(spark, either_strategy):
    edges, _ = generate_road_edges(seed=1)
    expected = brute_force.components(edge[:2] for edge in edges)
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert_same_rows(actual, expected.items())


def test_shortest_path_forest_breaks_ties_by_hop_count_and_id(spark, either_strategy):
    edges, nodes = generate_road_edges(seed=3)
    edges += [(a, b, 1.0, 0.0, 0.0) for a, b in zip(nodes[:90], nodes[17:])]
    origins = list(enumerate(nodes[::90]))
    actual = shortest_path_forest(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(origins, "origin bigint, node bigint"),
    )
    paths = brute_force.shortest_paths([edge[:3] for edge in edges], origins)
    assert_same_rows(actual, [path[:2] for path in paths.values() if len(path) > 1])


def create_path_graphs(spark, lengths):
    """Create disjoint paths, each starting at an origin node whose id is a multiple of 1,000."""
    nodes = [
        1000 * path_id + i
        for path_id, length in enumerate(lengths)
        for i in range(length)
    ]
    edges = spark.createDataFrame(
        [(n, n + 1, 1.0, n / 1000, 0.0) for n in nodes], EDGE_SCHEMA
    )
    return edges, spark.range(len(lengths)).selectExpr(
        "id AS origin", "1000 * id AS node"
    )


def test_paths_that_fit_in_a_block_need_one_cross_block_search(spark, monkeypatch):
    calls = []

    def nearest_origins_spy(*args):
        calls.append(args)
        return nearest_origins(*args)

    monkeypatch.setattr(graphs, "nearest_origins", nearest_origins_spy)
    assert_same_rows(
        shortest_path_forest(*create_path_graphs(spark, [90])),
        [(n + 1, n) for n in range(90)],
    )
    assert len(calls) == 1


def test_subtree_totals_for_trees_below_and_above_block_size(spark, configured):
    loads = spark.createDataFrame(
        [(1, 0), (2, 5), (1003, 7), (1007, 0)], "node long, people long"
    )
    with configured({BLOCK_ROWS_CONF: 5}):
        forest = stage_table(
            shortest_path_forest(*create_path_graphs(spark, [3, 7]), tree="tree")
        )
        totals = subtree_totals(loads, forest, "tree")
    assert_same_rows(forest.groupBy("tree").count(), [(0, 3), (None, 7)])
    long_path_totals = [(n, 7 if n <= 1003 else 0) for n in range(1000, 1008)]
    assert_same_rows(totals, [(0, 5), (1, 5), (2, 5), *long_path_totals])


def test_nearest_origins(spark, either_strategy):
    edges, nodes = generate_road_edges(seed=2)
    origins = list(enumerate([*nodes[::40], nodes[40]]))
    targets = [*nodes[::2], 1003, 2000, 9999]
    actual = nearest_origins(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(origins, "origin bigint, node bigint"),
        spark.createDataFrame([(node,) for node in targets], "node bigint"),
    )
    nearest = brute_force.nearest_origins([edge[:3] for edge in edges], origins)
    endpoints = {node for edge in edges for node in edge[:2]}
    assert_same_rows(
        actual, [(n, *nearest[n]) for n in endpoints & set(targets) & set(nearest)]
    )


def test_nearest_origins_on_long_path_spanning_many_blocks(spark, in_small_blocks):
    edges = [(n, n + 1, 1 + n % 3 / 4, 0.0, n / 64) for n in range(600)]
    origins = [(8, 600), (7, 0)]
    actual = nearest_origins(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(origins, "origin bigint, node bigint"),
        spark.range(0, 601, 7).toDF("node"),
    )
    nearest = brute_force.nearest_origins([edge[:3] for edge in edges], origins)
    assert_same_rows(actual, [(node, *nearest[node]) for node in range(0, 601, 7)])


def test_reachable_totals_bounds_staged_rows_on_long_chain_and_cycle(
    spark, monkeypatch
):
    size, row_counts = 20_000, []

    def stage_table_spy(df):
        row_counts.append((staged := stage_table(df)).count())
        return staged

    monkeypatch.setattr(hierarchy, "stage_table", stage_table_spy)
    nodes = spark.range(2 * size).selectExpr("id AS node", "1 AS weight")
    chain = spark.range(size - 1).selectExpr("id AS a", "id + 1 AS b")
    cycle = spark.range(size, 2 * size).selectExpr("id", f"{size} + (id + 1) % {size}")
    expected = [
        (node, size - node if node < size else size) for node in range(2 * size)
    ]
    assert_same_rows(reachable_totals(nodes, chain.union(cycle)), expected)
    assert max(row_counts) <= 3 * size


@pytest.mark.parametrize("count", [45, 80])
def test_reachable_totals_counts_shared_and_cyclic_nodes_once(spark, count):
    rng = random.Random(count)
    edges = [(rng.randrange(60), rng.randrange(54)) for _ in range(count)]
    edges += [(3, 3), (54, 55), (55, 56), (56, 54), (56, 57), (57, 58), (57, 58)]
    reachable = {node: {node} for node in range(60)}
    for a, b in edges * 60:
        reachable[a] |= reachable[b]
    nodes = spark.range(60).selectExpr("id AS node", "shiftleft(1L, int(id)) AS bit")
    totals = reachable_totals(nodes, spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        totals, [(node, sum(1 << n for n in ids)) for node, ids in reachable.items()]
    )


def test_transitive_closure_of_long_chain_ending_in_cycle(spark):
    chain = [(n, n + 1) for n in range(21)]
    edges = spark.createDataFrame([*chain, (21, 15)], "a bigint, b bigint")
    expected = [(a, b) for a in range(22) for b in range(22) if b > a or b >= 15]
    assert_same_rows(transitive_closure(edges), expected)


def test_transitive_closure_with_redundant_edges_and_self_loops(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)] + [(3, 3)] * 2
    expected = set(edges)
    for via in range(60):
        predecessors = [a for a, b in expected if b == via]
        expected |= {
            (a, b) for start, b in expected if start == via for a in predecessors
        }
    assert_same_rows(
        transitive_closure(spark.createDataFrame(edges, "a bigint, b bigint")), expected
    )


def test_regions_merge_across_tiles(spark, either_strategy):
    cells = generate_elevation_grid(seed=3)
    actual = with_regions(
        spark.createDataFrame(list(cells), "cell_row bigint, cell_col bigint"), 2
    )
    expected = [
        (*cell, *region) for cell, region in brute_force.regions(set(cells)).items()
    ]
    assert_same_rows(
        actual.select("cell_row", "cell_col", *node_to_cell("region")), expected
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_spill_levels_propagate_across_tiles(spark, either_strategy, seed):
    cells = generate_elevation_grid(seed, size=40)
    sources = set(list(cells)[::500])
    targets = set(list(cells)[::2])
    grid = spark.createDataFrame(
        [
            (*cell, height, cell in sources, cell in targets)
            for cell, height in cells.items()
        ],
        "cell_row bigint, cell_col bigint, elevation double, source boolean, wanted boolean",
    )
    levels = brute_force.spill_levels(cells, sources)
    expected = [(*cell, level) for cell, level in levels.items() if cell in targets]
    assert_same_rows(spill_levels(grid, tile_bits=2), expected)


def test_neighbourhoods_cross_tile_boundaries(spark):
    cells = generate_elevation_grid(seed=6, size=6)
    offsets = SIDE_OFFSETS | CORNER_OFFSETS
    grid = spark.createDataFrame(
        [(*cell, height) for cell, height in cells.items()],
        "cell_row bigint, cell_col bigint, height double",
    )
    rows = [
        (
            row,
            col,
            *(
                cells.get((row + dr, col + dc))
                for dr, dc in [(0, 0), *offsets.values()]
            ),
        )
        for row in range(-7, 7)
        for col in range(-7, 7)
    ]
    expected = [row for row in rows if any(height is not None for height in row[2:])]
    assert_same_rows(neighbourhoods(grid, "height", offsets, tile_bits=2), expected)


@pytest.mark.parametrize(
    "offsets", [SIDE_OFFSETS | CORNER_OFFSETS, {"north_west": (1, -1)}]
)
def test_neighbourhoods_match_for_array_and_scalar_columns(spark, offsets):
    cells = [
        (*cell, height)
        for cell, height in generate_elevation_grid(seed=6, size=6).items()
    ]
    duplicates = [
        *cells[:5],
        *((row, col, height + 1) for row, col, height in cells[5:10]),
    ]
    edge_cases = [(20, 20, None), (None, 0, 1.0), (0, None, 1.0), (-23040, 46080, 2.0)]
    grid = spark.createDataFrame(
        cells + duplicates + edge_cases,
        "cell_row bigint, cell_col bigint, height double",
    )
    wrapped = grid.withColumn("height", when(isnotnull("height"), array("height")))
    actual = neighbourhoods(wrapped, "height", offsets, tile_bits=2)
    unwrapped = actual.withColumns(
        {name: F.col(name)[0] for name in ("height", *offsets)}
    )
    assert_same_rows(unwrapped, neighbourhoods(grid, "height", offsets, tile_bits=2))
