"""Tests for the reports and output files of the flood map and spike removal jobs."""

import json
from collections import Counter
from itertools import pairwise

from ebbroute.terrain.flood_map import flood_map_polygons
from ebbroute.terrain.spikes import elevation_spike_removal
from tests import brute_force
from tests.comparing import assert_same_rows, reference_rows, as_tuples
from tests.worlds import sample, write_dataset


def test_flood_map_handles_hole_touching_exterior_ring_at_vertex(spark, tmp_path):
    cells = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (-1, -1)]
    samples = [sample(row / 256, col / 256, 12) for row, col in cells]
    data_dir = write_dataset(tmp_path, elevation_samples=samples)
    expected = [
        (-1, -1, -1, -1, False, 1, "-1 -1,0 -1,0 0,-1 0,-1 -1"),
        (0, 0, 0, 0, False, 8, "0 0,3 0,3 2,2 2,2 3,0 3,0 0"),
        (0, 0, 1, 1, True, 1, "1 1,1 2,2 2,2 1,1 1"),
    ]
    assert_same_rows(flood_map_polygons(spark, data_dir, output_dir=data_dir), expected)
    lines = "".join(
        file.read_text() for file in tmp_path.glob("flood_map.geojsonl/*.json")
    )
    geometries = {
        f["properties"]["zone_row"]: f["geometry"]
        for f in map(json.loads, lines.split())
    }
    assert geometries.keys() == {-1, 0} and geometries[0]["type"] == "Polygon"
    assert [ring[1] for ring in geometries[0]["coordinates"]] == [
        [3 / 256, 0],
        [1 / 256, 2 / 256],
    ]


def test_rings_match_flood_zone_area_and_perimeter(spark, tables):
    grid = reference_rows("terrain_grid", tables)
    flooded = {(c["cell_row"], c["cell_col"]) for c in grid if c["elevation"] <= 12}
    zone_by_cell = brute_force.regions(flooded)
    area = Counter()
    perimeter = Counter()
    for row, col, *start, is_hole, num_cells, outline in as_tuples(
        flood_map_polygons(spark, tables)
    ):
        vertices = [
            tuple(map(int, reversed(vertex.split()))) for vertex in outline.split(",")
        ]
        assert tuple(start) == vertices[0] == vertices[-1] == min(vertices)
        assert len(set(vertices)) == len(vertices) - 1
        area[row, col] += -num_cells if is_hole else num_cells
        perimeter[row, col] += sum(abs(sum(a) - sum(b)) for a, b in pairwise(vertices))
    assert area == Counter(zone_by_cell.values())
    assert perimeter == Counter(
        zone_by_cell[cell]
        for cell in flooded
        for neighbour in brute_force.side_neighbours(cell)
        if neighbour not in flooded
    )


def test_spike_removal_quarantines_outliers_and_keeps_samples_at_threshold(
    spark, tmp_path, either_strategy
):
    samples = [
        sample(0.0, 0.0, elevation)
        for elevation in (10, 10, 10, 10, 15, 40, -9999, None)
    ]
    data_dir = write_dataset(
        tmp_path, elevation_samples=[*samples, sample(0.0, 1 / 256, 16)]
    )
    expected = [
        (0, 0, 6, 1, 10, 95 / 6, 11.0, True),
        (0, 1, 1, 1, 10, 16.0, None, False),
    ]
    assert_same_rows(
        elevation_spike_removal(spark, data_dir, output_dir=data_dir), expected
    )
    for name, elevations in (
        ("clean_samples", [10, 10, 10, 10, 15]),
        ("quarantine", [16, 40]),
    ):
        output_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        assert_same_rows(output_df.select("elevation"), zip(elevations))
