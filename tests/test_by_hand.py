"""Test jobs against hand-computed results on small datasets with ties, nulls and boundary values."""

from ebbroute.exposure.areas import region_tree_exposure
from ebbroute.maps.changes import place_version_history
from ebbroute.maps.quality import (
    broken_references,
    duplicate_place_pairs,
    swapped_place_positions,
)
from ebbroute.plans.refuges import repeat_evacuations
from ebbroute.plans.scenarios import plan_changes_after_edits
from ebbroute.terrain.coverage import balanced_run_boxes
from ebbroute.terrain.quality import borderline_places
from tests.comparing import assert_same_rows
from tests.worlds import (
    timestamp_at_hour,
    make_node,
    make_relation,
    sample,
    make_way,
    write_dataset,
)


def town(node_id, lat, lon, population="10", version=1, visible=True, **tags):
    return make_node(
        node_id, lat, lon, version, visible, place="town", population=population, **tags
    )


def city(node_id, lat, lon, version=1, visible=True):
    return make_node(
        node_id, lat, lon, version, visible, place="city", population="1000"
    )


def test_repeat_evacuations(spark, tmp_path):
    """Town 1 is equidistant from city 3 (floods at exactly 25 m) and city 4 (stays safe)."""
    places = [
        town(1, 0, 0),
        town(2, 0, -2, "many"),
        city(3, 0, -1),
        city(4, 0, 1),
        town(5, 0, 2),
    ]
    samples = [
        sample(p["lat"], p["lon"], h) for p, h in zip(places, (12, 0, 25, 26, 0))
    ]
    data_dir = write_dataset(tmp_path, map_elements=places, elevation_samples=samples)
    expected = [(1, 10, 3, 25.0, 4, 0.0), (2, None, 3, 25.0, 4, 2.0)]
    assert_same_rows(repeat_evacuations(spark, data_dir), expected)


def test_borderline_places(spark, tmp_path):
    elevations = {
        1: [12, 13],
        2: [1, 2, 90, None],
        3: [12, 12],
        4: [13, -9999],
        5: [13, 14, -30],
    }
    data_dir = write_dataset(
        tmp_path,
        map_elements=[town(node_id, 0, node_id) for node_id in elevations],
        elevation_samples=[
            sample(0, n, value) for n, values in elevations.items() for value in values
        ],
    )
    assert_same_rows(
        borderline_places(spark, data_dir).select(
            "id", "elevation", "flooded_samples", "outvoted"
        ),
        [(1, 12.5, 1, False), (2, 31.0, 2, True), (5, -1.0, 1, True)],
    )


def test_swapped_place_positions(spark, tmp_path):
    """Town 3 has elevation data in both coordinate orders; town 4 just misses a cell with data."""
    positions = {
        1: (4, 52),
        2: (120, 10),
        3: (1, 2),
        4: (4, 52.0625),
        5: (None, 52),
        6: (52, 4),
    }
    data_dir = write_dataset(
        tmp_path,
        map_elements=[
            town(node_id, *position) for node_id, position in positions.items()
        ],
        elevation_samples=[
            sample(*coords, 5) for coords in ((52, 4), (10, 120), (1, 2), (2, 1))
        ],
    )
    expected = [(1, None, 10, 52.0, 4.0), (2, None, 10, 10.0, 120.0)]
    assert_same_rows(swapped_place_positions(spark, data_dir), expected)


def test_broken_references(spark, tmp_path):
    elements = [
        *(
            make_node(1, 0, 0),
            make_node(1, 0, 0),
            make_node(2, 0, 0),
            make_node(2, None, None, 2, False),
        ),
        *(
            make_way(1, [1, 2, 2, 9, None]),
            make_way(2, [1]),
            make_way(3, [9], 1, False),
            make_way(4, []),
        ),
        make_relation(
            1, [("way", 2, ""), ("node", 2, ""), ("way", 3, ""), ("relation", 2, None)]
        ),
    ]
    actual = broken_references(spark, write_dataset(tmp_path, map_elements=elements))
    assert_same_rows(actual, [("way", 1, 5, 2, 2), ("relation", 1, 4, 1, 2)])


def test_plan_changes_after_edits(spark, tmp_path):
    """Deleting city 7, the tie-break winner for town 1, reassigns it. Town 2 is only renamed."""
    towns = [town(1, 0, 0), town(2, 0, 2, "many"), town(3, 0, 3, "many"), town(4, 0, 4)]
    edits = [
        *(
            city(7, 0, -1, 2, False),
            town(2, 0, 2, "many", 2, name="New"),
            town(3, 0, 3, "30", 2),
        ),
        *(town(4, 0, 6, version=2), town(5, 0, 5), town(1, 0, 0, "999")),
    ]
    elevations = {-1: 50, 0: 0, 1: 50, 2: 0, 3: 0, 4: 0, 5: 12, 6: 13}
    data_dir = write_dataset(
        tmp_path,
        map_elements=[*towns, city(7, 0, -1), city(8, 0, 1)],
        map_edits=edits,
        elevation_samples=[
            sample(0, lon, elevation) for lon, elevation in elevations.items()
        ],
    )
    expected = [
        (1, False, "changed", 7, 8, 10, 10),
        (3, False, "changed", 8, 8, None, 30),
        (4, False, "removed", 8, None, 10, None),
        (5, False, "added", None, 8, None, 10),
    ]
    assert_same_rows(plan_changes_after_edits(spark, data_dir), expected)


def test_place_version_history(spark, tmp_path):
    """The extract takes precedence for version 2 of both nodes, so node 2 is never a settlement."""
    undated_town = town(1, 0, 0, "many", 5, False) | {"timestamp": None}
    data_dir = write_dataset(
        tmp_path,
        map_elements=[
            town(1, 0, 0, "20", 2, name="Old"),
            undated_town,
            make_node(2, 0, 0, 2),
        ],
        map_edits=[
            town(1, 0, 0, "99", 2),
            make_node(1, 0, 0, 1),
            town(2, 0, 0, version=2),
        ],
    )
    expected = [
        (1, 1, None, None, False, timestamp_at_hour(1), timestamp_at_hour(2), False),
        (1, 2, "Old", 20, False, timestamp_at_hour(2), None, False),
        (1, 5, None, None, True, None, None, True),
    ]
    assert_same_rows(place_version_history(spark, data_dir), expected)


def test_balanced_run_boxes(spark, tmp_path):
    """Eight valid samples give a limit of two per box, so a box with exactly two is not split."""
    positions = [*[(-1, -1)] * 3, (64, 0), (70, 10), (1, 1), (31, 31), (32, 0)]
    samples = [*(sample(*coords, 5) for coords in positions), sample(1, 1, None)]
    boxes = balanced_run_boxes(
        spark, write_dataset(tmp_path, elevation_samples=samples), shares=4
    )
    expected = [
        (64.0, 0.0, 64.0, 2, False),
        (0.0, 0.0, 32.0, 2, False),
        (32.0, 0.0, 32.0, 1, False),
    ]
    assert_same_rows(boxes, [*expected, (-1.0, -1.0, 1 / 256, 3, True)])


def test_region_tree_exposure(spark, tmp_path):
    """Town 22 lies on the boundary between the two districts. Regions 3 and 4 form a cycle."""

    def make_region(relation_id, *children, **tags):
        members = [(member_type, ref, "subarea") for member_type, ref in children]
        return make_relation(relation_id, members, boundary="administrative", **tags)

    towns = [
        town(21, 0.5, 0.5, "1"),
        town(22, 0.5, 1, "10"),
        town(23, 0.5, 1.5, "many"),
    ]
    elements = [
        *(make_node(3 * lat + lon, lat, lon) for lat in range(2) for lon in range(3)),
        *(
            make_way(n, [n, n + 1, n + 4, n + 3, n], boundary="administrative")
            for n in range(2)
        ),
        *(
            make_region(1, ("way", 0), name="West"),
            make_region(2, ("way", 1), ("way", 9), ("node", 0)),
        ),
        make_region(3, ("relation", 1), ("relation", 4), ("way", 0)),
        *(
            make_region(4, ("relation", 2), ("relation", 3)),
            make_region(5, ("relation", 5)),
        ),
    ]
    samples = [sample(place["lat"], place["lon"], 12) for place in towns]
    data_dir = write_dataset(
        tmp_path, map_elements=elements + towns, elevation_samples=samples
    )
    expected = [
        (1, "West", 1, 2, 11),
        (2, None, 1, 2, 10),
        (3, None, 2, 3, 11),
        (4, None, 2, 3, 11),
    ]
    assert_same_rows(
        region_tree_exposure(spark, data_dir), [*expected, (5, None, 0, 0, 0)]
    )


def test_detects_duplicate_names_under_turkish_locale(spark, tmp_path):
    places = [town(1, 0, 0, name="IJmuidén"), town(2, 0, 0, name="ijmuidén ")]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        pairs = duplicate_place_pairs(
            spark, write_dataset(tmp_path, map_elements=places)
        )
        assert_same_rows(pairs, [(1, 2, "ijmuidén", 0.0)])
    finally:
        locale.setDefault(original_locale)
