"""Test spatial joins against brute force, with a third of the points co-located and some outliers."""

import random

import pytest

from ebbroute.operators import boxes, within
from ebbroute.operators.blocks import assign_spatial_blocks
from ebbroute.operators.nearest import join_nearest, join_nearest_on_globe
from ebbroute.operators.polygons import points_in_polygons
from ebbroute.operators.within import join_within_radius, with_totals_within
from ebbroute.workspace import stage
from tests.brute_force import distance
from tests.comparing import assert_same_rows, as_tuples


def generate_random_points(seed, count, kinds):
    rng = random.Random(seed)
    coords = [(rng.randrange(24) / 8, rng.randrange(24) / 8) for _ in range(count)]
    coords += [(1.0, 1.0)] * (count // 2) + [
        (-60.0, rng.uniform(-180, 180)) for _ in range(5)
    ]
    return [
        {"id": point_id, "lat": lat, "lon": lon, "kind": rng.randrange(kinds)}
        for point_id, (lat, lon) in enumerate(coords)
    ]


SOURCES = generate_random_points(1, 160, kinds=4)
TARGETS = generate_random_points(2, 300, kinds=3)


def create_points_df(spark, rows, id_col):
    schema = f"{id_col} bigint, lat double, lon double, kind int"
    return stage(spark.createDataFrame([tuple(row.values()) for row in rows], schema))


@pytest.fixture(scope="module")
def sources(spark):
    return create_points_df(spark, SOURCES, "id")


@pytest.fixture(scope="module")
def targets(spark):
    return create_points_df(spark, TARGETS, "target")


def rank_by_distance(source, candidates=TARGETS):
    return sorted((distance(source, target), target["id"]) for target in candidates)


def get_same_kind_targets(source):
    return [target for target in TARGETS if target["kind"] == source["kind"]]


@pytest.fixture(params=["broadcast", "shuffled and deep"])
def either_search(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("in_small_blocks")
        monkeypatch.setattr(boxes, "MAX_FAN_OUT", 4)


def test_join_nearest_returns_k_nearest_neighbours(sources, targets, either_search):
    result = join_nearest(sources, targets.drop("kind"), count=3, rank="choice")
    expected = [
        (source["id"], rank, *match)
        for source in SOURCES
        for rank, match in enumerate(rank_by_distance(source)[:3], start=1)
    ]
    assert_same_rows(result.select("id", "choice", "distance", "target"), expected)


def test_join_nearest_keeps_all_ties(sources, targets, either_search):
    result = join_nearest(sources, targets.drop("kind"), keep_ties=True)
    ranked = {source["id"]: rank_by_distance(source) for source in SOURCES}
    expected = [
        (source_id, *m)
        for source_id, matches in ranked.items()
        for m in matches
        if m[0] == matches[0][0]
    ]
    assert_same_rows(result.select("id", "distance", "target"), expected)


def test_approximate_nearest_distance_is_within_stretch_factor(
    sources, targets, either_search
):
    result = as_tuples(join_nearest(sources, targets.drop("kind"), stretch=1.5))
    assert len(result) == len(SOURCES)
    for source_id, *_, target_id, dist in result:
        assert dist == distance(SOURCES[source_id], TARGETS[target_id])
        assert dist <= 1.5 * rank_by_distance(SOURCES[source_id])[0][0]


@pytest.mark.parametrize("keep_ties", [False, True])
def test_join_nearest_allows_duplicate_source_rows_and_ids(
    spark, either_search, keep_ties
):
    schema = "id bigint, lat double, lon double"
    rows = [
        (1, 0.0, 0.0),
        (1, -0.0, 0.0),
        (1, 9.0, 0.0),
        (1, 50.0, 50.0),
        (1, 50.0, 50.0),
    ]
    cities = spark.range(100).selectExpr("id AS city", "id / 10 AS lat", "0D AS lon")
    result = join_nearest(
        spark.createDataFrame(rows, schema), cities, reach=1, keep_ties=keep_ties
    )
    assert_same_rows(result.select("city"), [(0,), (0,), (90,), (None,), (None,)])


def test_join_nearest_preserves_sources_when_targets_are_empty(sources, targets):
    result = join_nearest(
        sources, targets.drop("kind").limit(0), count=2, rank="choice"
    )
    expected = [(source["id"], None, None, None) for source in SOURCES]
    assert_same_rows(result.select("id", "target", "distance", "choice"), expected)


@pytest.mark.parametrize("reach", [0.25, 1000.0])
def test_join_nearest_matches_same_kind_within_max_distance(
    sources, targets, either_search, reach
):
    result = join_nearest(sources, targets, layer="kind", reach=reach)
    expected = [
        (
            s["id"],
            *next(
                (
                    m
                    for m in rank_by_distance(s, get_same_kind_targets(s))
                    if m[0] <= reach
                ),
                (None, None),
            ),
        )
        for s in SOURCES
    ]
    assert_same_rows(result.select("id", "distance", "target"), expected)


def test_join_nearest_ranks_by_distance_plus_penalty(sources, targets, either_search):
    penalized_targets = targets.selectExpr("target", "lat", "lon", "kind / 2 AS toll")
    result = join_nearest(sources, penalized_targets, toll="toll", count=2, reach=0.5)

    def rank_by_cost(source):
        candidates = [(distance(source, t), t["kind"] / 2, t["id"]) for t in TARGETS]
        in_range = [
            (dist + penalty, penalty, target_id)
            for dist, penalty, target_id in candidates
            if dist <= 0.5
        ]
        return sorted(in_range) or [(None, None, None)]

    expected = [
        (source["id"], *match)
        for source in SOURCES
        for match in rank_by_cost(source)[:2]
    ]
    assert_same_rows(
        result.selectExpr("id", "distance + toll", "toll", "target"), expected
    )


def test_join_nearest_rejects_string_columns_in_broadcast_targets(sources, targets):
    with pytest.raises(TypeError):
        join_nearest(
            sources, targets.selectExpr("lat", "lon", "string(target) AS name")
        )


def test_join_nearest_on_globe_wraps_around_and_breaks_ties_by_id(spark, either_search):
    schema = "id bigint, lat double, lon double"
    places = spark.createDataFrame(
        [(1, 0.0, 179.5), (2, 89.5, 0.0), (3, 10.0, 20.3)], schema
    )
    cities = [(1, 0.0, -179.5), (2, 0.0, 177.0), (3, 89.5, 180.0), (4, 88.0, 0.0)]
    cities += [(6, 11.0, 20.3), (5, 9.0, 20.3)]
    cities = spark.createDataFrame(cities, schema).withColumnRenamed("id", "city")
    result = join_nearest_on_globe(places, cities, "city").select(
        "id", "city", "distance_km"
    )
    km_per_degree = 111.19492664455873
    assert_same_rows(
        result, [(1, 1, km_per_degree), (2, 3, km_per_degree), (3, 5, km_per_degree)]
    )


def test_with_totals_within_sums_targets_in_radius(sources, targets, either_search):
    weights = targets.selectExpr("lat", "lon", "1 AS targets", "target AS ids")
    neighbours = {
        s["id"]: [target_id for dist, target_id in rank_by_distance(s) if dist <= 0.625]
        for s in SOURCES
    }
    assert_same_rows(
        with_totals_within(sources, weights, 0.625).select("id", "targets", "ids"),
        [(source_id, len(ids), sum(ids)) for source_id, ids in neighbours.items()],
    )


@pytest.mark.parametrize("partners_per_key", [5, 1000])
def test_join_within_radius_returns_all_matching_pairs(
    sources, targets, monkeypatch, partners_per_key
):
    monkeypatch.setattr(within, "PARTNERS_PER_KEY", partners_per_key)
    pairs = join_within_radius(sources, targets, 0.25, on=["kind"]).select(
        "id", "distance", "target"
    )
    expected = [
        (s["id"], *m)
        for s in SOURCES
        for m in rank_by_distance(s, get_same_kind_targets(s))
        if m[0] <= 0.25
    ]
    assert_same_rows(pairs, expected)


def test_assign_spatial_blocks_splits_colocated_points(targets, in_small_blocks):
    assigned_df, num_blocks = assign_spatial_blocks(targets, "target")
    sizes = [size for _, size in as_tuples(assigned_df.groupBy("block").count())]
    assert num_blocks > 1 and sum(sizes) == len(TARGETS) and max(sizes) <= 90


def to_float_coordinates(coords):
    return [(float(lat), float(lon)) for lat, lon in coords]


def test_points_in_concave_self_intersecting_and_degenerate_polygons(spark):
    rings = {
        "notched": [(0, 0), (0, 4), (4, 4), (2, 2), (4, 0)],
        "bow tie": [(0, 0), (4, 4), (0, 4), (4, 0)],
        "wound twice": [(0, 0), (0, 4), (4, 4), (4, 0)] * 2,
        "one point": [(1, 2)] * 3,
    }
    polygons = spark.createDataFrame(
        [
            (name, to_float_coordinates([*ring, ring[0]]))
            for name, ring in rings.items()
        ],
        "name string, ring array<struct<lat:double,lon:double>>",
    )
    coords = [(1, 2), (3, 2), (2, 2), (2, 1), (0, 2), (4, 2), (2, -1), (0, 5)]
    points = spark.createDataFrame(
        to_float_coordinates(coords), "lat double, lon double"
    )
    points_by_polygon = {
        "notched": [(1, 2), (2, 2), (2, 1), (0, 2)],
        "bow tie": [(2, 2), (2, 1)],
        "wound twice": [(0, 2), (4, 2)],
        "one point": [(1, 2)],
    }
    expected = [
        (float(lat), float(lon), name)
        for name, inside in points_by_polygon.items()
        for lat, lon in inside
    ]
    assert_same_rows(points_in_polygons(points, polygons), expected)
