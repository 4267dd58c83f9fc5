"""Tests for cell grids and tag parsing."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, expr, struct, transform

from ebbroute.functions.cells import HexGrid
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import WORLD, great_circle_km
from ebbroute.functions.tags import parse_integer
from ebbroute.maps.places import geodesic_cell_elevation
from ebbroute.plans.job import evacuation_job_geodesic
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import cell_means
from tests.comparing import assert_same_rows, reference_rows, as_tuples

# Coordinates and cell IDs from the public documentation of H3 and projects that use it.
KNOWN_CELLS = [
    (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
    (37.7749, -122.4194, 9, "89283082803ffff"),
    (37.769377, -122.388903, 9, "89283082e73ffff"),
    (0.0, 0.0, 9, "89754e64993ffff"),
    (0.0, 0.0, 0, "8075fffffffffff"),
    (90.0, 0.0, 0, "8001fffffffffff"),
    (-90.0, 0.0, 0, "80f3fffffffffff"),
    (45.0, 40.0, 2, "822d57fffffffff"),
    (20.0, 123.0, 2, "824b9ffffffffff"),
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (52.516262, 13.377704, 8, "881f1d4887fffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (55.71290588, 37.79506683, 15, f"{644325524701193974:x}"),
]
PENTAGONS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def make_spiral_points(spark, count):
    """Generate points covering the globe along a golden-angle spiral."""
    return spark.range(count).selectExpr(
        f"degrees(asin((2 * id + 1) / {count} - 1)) AS lat",
        "pmod(id * 137.50776405003785D, 360) - 180 AS lon",
    )


@pytest.mark.parametrize("resolution", sorted({row[2] for row in KNOWN_CELLS}))
def test_geodesic_cells_match_known_h3_ids(spark, resolution):
    rows = [row for row in KNOWN_CELLS if row[2] == resolution]
    rows.append((math.nan, 0.0, resolution, None))
    points = spark.createDataFrame(
        rows, "lat double, lon double, resolution int, address string"
    )
    for row in GeodesicGrid(resolution).assign(points).collect():
        assert (row.cell and f"{row.cell:x}") == row.address


@pytest.mark.parametrize("resolution", [0, 1, 2, 3])
def test_geodesic_cells_tile_the_globe_across_face_edges(spark, resolution):
    """Cells match the H3 cell count, are compact, and avoid each pentagon's deleted sector."""
    expected_count = 2 + 120 * 7**resolution
    points = GeodesicGrid(resolution).assign(
        make_spiral_points(spark, 20 * expected_count)
    )
    cells = points.groupBy("cell").agg(
        collect_list(struct("lat", "lon")).alias("points")
    )
    first = col("points")[0]
    distances = transform(
        "points", lambda p: great_circle_km(first.lat, first.lon, p.lat, p.lon)
    )
    max_distance_by_cell = dict(as_tuples(cells.select("cell", array_max(distances))))
    assert len(max_distance_by_cell) == expected_count
    assert max(max_distance_by_cell.values()) < 2 * 1410 / math.sqrt(7) ** resolution
    for cell in max_distance_by_cell:
        if (cell >> 45) % 128 in PENTAGONS:
            assert not f"{cell % 8**15:o}".startswith("1")


def test_place_elevation_is_geodesic_cell_mean(spark, tables):
    samples = read_table(spark, tables, "elevation_samples").filter(WORLD.contains())
    means = dict(as_tuples(cell_means(samples, GeodesicGrid()).drop("samples")))
    places = geodesic_cell_elevation(spark, tables).toArrow()
    expected = [row.values() for row in reference_rows("places_extracted", tables)]
    assert_same_rows(
        places.drop_columns(["cell", "cell_address", "elevation"]), expected
    )
    for place in places.to_pylist():
        assert place["elevation"] == means.get(place["cell"])
        assert place["cell_address"] == f"{place['cell']:x}"


def test_geodesic_evacuation_job_totals_reconcile(spark, small_tables):
    unsafe_df = geodesic_cell_elevation(spark, small_tables).filter(
        "NOT harbour AND elevation <= 12"
    )
    people_sum = expr("sum(coalesce(num_evacuees, new_population))")
    totals = dict(
        as_tuples(
            evacuation_job_geodesic(spark, small_tables)
            .groupBy("dataset")
            .agg(people_sum)
        )
    )
    assert totals["total"] == unsafe_df.agg(F.sum("population")).first()[0]
    assert totals["plan"] == totals["destinations"] > 0


def test_hex_grid_assigns_points_to_nearest_centre(spark):
    def distance_to_centre(row, q, r):
        return math.hypot(
            row.lat - 1.5 * r * 0.7, row.lon - math.sqrt(3) * (q + r / 2) * 0.7
        )

    for row in HexGrid(side=0.7).assign(make_spiral_points(spark, 2000)).collect():
        distances = [
            distance_to_centre(row, row.hex_q + q, row.hex_r + r)
            for q in (-1, 0, 1)
            for r in (-1, 0, 1)
        ]
        assert distance_to_centre(row, row.hex_q, row.hex_r) == min(distances)


def test_parse_integer(spark):
    expected = {
        "12": 12,
        " +35\t": 35,
        "12.7": 12,
        "12.": 12,
        "-3.9": -3,
        ".5": 0,
        ".": 0,
        "-.": 0,
    }
    expected |= {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "000000000007\n": 7}
    expected |= dict.fromkeys(["", " ", "-", "1,200", "1e3", "1 2", "1.2.3"])
    expected |= dict.fromkeys(["2147483648", "３", None])
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(as_tuples(df.select("text", parse_integer(col("text"))))) == expected
