"""Check that approximation, sampling and ML jobs stay within their stated error bounds."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, expr, log

from ebbroute.models.population import population_estimate_model, score_settlements
from ebbroute.models.terrain import terrain_gap_model
from ebbroute.plans.gathering import staging_site_clusters
from ebbroute.plans.refuges import approx_nearest_safe_city
from ebbroute.sources.inputs import read_heights, read_table
from ebbroute.terrain.coverage import approx_cell_coverage
from ebbroute.terrain.thinning import elevation_thinning, thin_samples
from tests.brute_force import distance
from tests.comparing import assert_same_rows, reference_rows, as_tuples
from tests.worlds import make_node, generate_edge_case_dataset, write_dataset


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def square_of(row):
    return math.floor(row["lat"]), math.floor(row["lon"])


def cell_of(row):
    return row["cell_row"], row["cell_col"]


def is_held_out(row, col):
    return (row + 3 * col) % 10 == 0


def test_approx_nearest_safe_city(spark, tables):
    pairs = reference_rows("place_city_pairs", tables)
    distances = {
        (pair["id"], pair["destination_id"]): pair["distance"] for pair in pairs
    }
    min_distances = {
        pair["id"]: pair["distance"] for pair in pairs if pair["choice"] == 1
    }
    for place_id, city_id, dist in as_tuples(approx_nearest_safe_city(spark, tables)):
        assert dist == distances[place_id, city_id] <= 1.1 * min_distances.pop(place_id)
    assert not min_distances


def test_approx_cell_coverage(spark, tables):
    squares = group_rows(reference_rows("valid_samples", tables), square_of)
    for lat, lon, n_samples, n_cells, n_positions in as_tuples(
        approx_cell_coverage(spark, tables)
    ):
        rows = squares.pop((lat, lon))
        assert n_samples == len(rows)
        assert n_cells == pytest.approx(len(set(map(cell_of, rows))), rel=0.05, abs=3)
        distinct_positions = {(row["lat"], row["lon"]) for row in rows}
        assert n_positions == pytest.approx(len(distinct_positions), rel=0.05, abs=3)
    assert not squares


def test_coverage_estimates_ignore_duplicate_rows(spark, medium_tables, tmp_path):
    samples = read_table(spark, medium_tables, "elevation_samples")
    samples.union(samples).repartition(5).write.parquet(
        f"{tmp_path}/elevation_samples.parquet"
    )
    expected, actual = (
        approx_cell_coverage(spark, str(path)) for path in (medium_tables, tmp_path)
    )
    assert_same_rows(actual.drop("samples"), expected.drop("samples"))


def test_elevation_thinning(spark, tables, tmp_path):
    def count_readings(rows):
        return Counter((row["lat"], row["lon"], row["elevation"]) for row in rows)

    cells = group_rows(reference_rows("valid_samples", tables), cell_of)
    sampled = (
        elevation_thinning(spark, tables, output_dir=str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    for cell, rows in group_rows(sampled, cell_of).items():
        all_rows = cells.pop(cell)
        assert len(rows) == min(len(all_rows), 3) and count_readings(
            rows
        ) <= count_readings(all_rows)
        assert {row["weight"] for row in rows} == {len(all_rows) / len(rows)}
    assert not cells
    assert read_heights(spark, f"{tmp_path}/thinned_samples.parquet").isEmpty() == (
        not sampled
    )


def test_thinning_preserves_mean_elevation(spark, medium_tables):
    elevations = [
        row["elevation"] for row in reference_rows("valid_samples", medium_tables)
    ]
    weighted_mean = expr("sum(weight * elevation) / sum(weight)")
    estimate = elevation_thinning(spark, medium_tables).agg(weighted_mean).first()[0]
    assert abs(estimate - statistics.fmean(elevations)) <= 0.05 * statistics.pstdev(
        elevations
    )


def test_thinning_samples_duplicates_proportionally_regardless_of_row_order(spark):
    """Each of the 3000 cells has three distinct readings, with frequencies 6, 3 and 1."""
    samples = spark.range(3000).selectExpr(
        "id / 256 AS lat",
        "0D AS lon",
        "explode(array(6, 6, 6, 6, 6, 6, 3, 3, 3, 1)) AS elevation",
    )
    sampled = thin_samples(samples, 3)
    counts = dict(as_tuples(sampled.groupBy("elevation").count()))
    assert counts == pytest.approx({6: 5400, 3: 2700, 1: 900}, abs=150)
    assert_same_rows(thin_samples(samples.repartition(7), 3), sampled)


def test_staging_sites_are_weighted_cluster_centroids(spark, tables):
    def weighted_centroid(rows):
        weights = [row["population"] for row in rows]
        return {
            axis: statistics.fmean([r[axis] for r in rows], weights)
            for axis in ("lat", "lon")
        }

    def weighted_inertia(rows, site):
        return sum(row["population"] * distance(row, site) ** 2 for row in rows)

    register = reference_rows("place_register", tables)
    places = {p["id"]: p for p in register if p["unsafe"] and p["population"]}
    assignments = staging_site_clusters(spark, tables).toArrow().to_pylist()
    result = [places.pop(row["id"]) | row for row in assignments]
    assert not places
    inertia = single_site_inertia = 0.0
    for square, rows in group_rows(result, square_of).items():
        assert {(row["square_lat"], row["square_lon"]) for row in rows} == {square}
        clusters = group_rows(rows, lambda row: (row["site_lat"], row["site_lon"]))
        sites = [{"lat": lat, "lon": lon} for lat, lon in clusters]
        assert len(sites) <= 5
        for site, members in zip(sites, clusters.values()):
            assert distance(site, weighted_centroid(members)) <= 0.001
            for other in sites:
                assert all(
                    distance(row, site) <= distance(row, other) for row in members
                )
            inertia += weighted_inertia(members, site)
        single_site_inertia += weighted_inertia(rows, weighted_centroid(rows))
    assert inertia <= 0.4 * single_site_inertia


def test_staging_sites_do_not_depend_on_partitioning(spark, medium_tables, configured):
    expected = sorted(as_tuples(staging_site_clusters(spark, medium_tables)))
    with configured(
        {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            sorted(as_tuples(staging_site_clusters(spark, medium_tables))) == expected
        )


def test_every_settlement_gets_a_population_estimate(spark, tables):
    def get_split(row):
        return (
            "unlabelled"
            if not row["population"]
            else "train" if row["id"] % 5 else "test"
        )

    estimates = population_estimate_model(spark, tables).toArrow()
    expected = [
        (row["id"], row["place_class"], get_split(row), row["population"] or None)
        for row in reference_rows("located_nodes", tables)
        if row["place_class"] != "other"
    ]
    assert_same_rows(estimates.drop_columns("estimate"), expected)
    assert all(
        0 < estimate < math.inf for estimate in estimates["estimate"].to_pylist()
    )


def test_population_model_beats_class_mean_baseline_on_test_split(spark, large_tables):
    scored = population_estimate_model(spark, large_tables).withColumn(
        "truth", log("population")
    )
    training = scored.filter("split = 'train'")
    class_means = training.groupBy("place_class").agg(avg("truth").alias("usual"))
    held_out = scored.filter("split = 'test'").join(class_means, "place_class")
    mae_exprs = ("avg(abs(ln(estimate) - truth))", "avg(abs(usual - truth))")
    model_mae, baseline_mae = held_out.selectExpr(*mae_exprs).first()
    assert model_mae < 0.95 * baseline_mae


def test_saved_population_model_ignores_held_out_labels(spark, odd_tables, tmp_path):
    dataset = generate_edge_case_dataset(seed=1)
    for row in dataset["map_elements"]:
        if row["id"] % 5 == 0 and row["tags"]:
            row["tags"]["population"] = "999999"
    population_estimate_model(
        spark, write_dataset(tmp_path, **dataset), output_dir=str(tmp_path)
    )
    elements = read_table(spark, odd_tables, "map_elements")
    assert_same_rows(
        score_settlements(elements, f"{tmp_path}/population_model").select(
            "id", "estimate"
        ),
        population_estimate_model(spark, odd_tables).select("id", "estimate"),
    )


@pytest.mark.parametrize("populations", [[], ["5000"], ["70", "70"]])
def test_population_model_handles_little_or_no_training_data(
    spark, tmp_path, populations
):
    labels = enumerate([None, *populations])
    towns = [
        make_node(node_id, 1.0, 1.0, place="town", population=label)
        for node_id, label in labels
    ]
    result = population_estimate_model(
        spark, write_dataset(tmp_path, map_elements=towns)
    )
    assert [0 < row.estimate < math.inf for row in result.collect()] == [True] * len(
        towns
    )


def get_known_neighbour_elevations(grid):
    neighbours = defaultdict(list)
    for (row, col), elevation in grid.items():
        if not is_held_out(row, col):
            for cell in (
                (row + dr, col + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
            ):
                if cell not in grid or is_held_out(*cell):
                    neighbours[cell].append(elevation)
    return {
        cell: elevations
        for cell, elevations in neighbours.items()
        if len(elevations) >= 4
    }


def test_terrain_gap_model_beats_neighbour_mean_baseline(spark, tables):
    grid = {
        cell_of(row): row["elevation"] for row in reference_rows("terrain_grid", tables)
    }
    neighbours = get_known_neighbour_elevations(grid)
    result = as_tuples(terrain_gap_model(spark, tables))
    expected = [
        (*cell, "test" if cell in grid else "gap", grid.get(cell))
        for cell in neighbours
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(math.isfinite(row[4]) for row in result)
    held_out = [row for row in result if row[2] == "test"]
    if len(held_out) >= 1000:
        labels = [row[3] for row in held_out]
        baseline = [statistics.fmean(neighbours[row[:2]]) for row in held_out]
        assert math.dist([row[4] for row in held_out], labels) <= 0.9 * math.dist(
            baseline, labels
        )


def test_held_out_cells_do_not_influence_terrain_estimates(spark, odd_tables, tmp_path):
    dataset = generate_edge_case_dataset(seed=1)
    for row in dataset["elevation_samples"]:
        if is_held_out(row["lat"] * 256 // 1, row["lon"] * 256 // 1):
            row["elevation"] = 777
    original, perturbed = (
        terrain_gap_model(spark, data_dir).drop("kind", "elevation")
        for data_dir in (odd_tables, write_dataset(tmp_path, **dataset))
    )
    assert_same_rows(original, perturbed)
