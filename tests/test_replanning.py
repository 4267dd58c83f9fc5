"""Compare multi-plan jobs with plans computed one at a time on filtered input tables."""

from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq

from ebbroute.plans.box_audit import evacuation_box_audit
from ebbroute.plans.releases import evacuation_order_history
from ebbroute.sources.inputs import table_path
from tests import brute_force
from tests.comparing import assert_same_rows, reference_rows, run_sql, as_tuples
from tests.worlds import (
    timestamp_at_hour,
    make_node,
    make_elevation_update,
    request,
    sample,
    write_dataset,
)

RELEASE_CUTOFFS_SQL = """
    SELECT DISTINCT date_trunc('week', published_at) + INTERVAL 7 DAY
    FROM (SELECT published_at FROM map_edits UNION SELECT published_at FROM elevation_updates)
    ORDER BY 1
"""
MAP_SNAPSHOT_SQL = """
    FROM map_elements UNION ALL
    SELECT * EXCLUDE (published_at) FROM map_edits ANTI JOIN map_elements USING (id, type, version)
    WHERE published_at < '{}'
"""
SAMPLES_SNAPSHOT_SQL = """
    WITH winners AS (
        SELECT lat, lon, elevation, tile_id FROM elevation_updates
        WHERE published_at < '{}' AND abs(lat) <= 90 AND abs(lon) <= 180
            AND elevation BETWEEN -500 AND 9000
        QUALIFY 1 = row_number()
            OVER (PARTITION BY lat, lon ORDER BY surveyed_at DESC, update_id DESC)
    )
    FROM winners UNION ALL FROM elevation_samples ANTI JOIN winners USING (lat, lon)
"""
SAMPLES_IN_BBOX_SQL = (
    "FROM elevation_samples WHERE lat > {} AND lat < {} AND lon > {} AND lon < {}"
)


def get_expected_for_snapshot(name, tables, snapshot_dir, elements_sql, samples_sql):
    data_dir = write_dataset(snapshot_dir)
    for table, sql in (
        ("map_elements", elements_sql),
        ("elevation_samples", samples_sql),
    ):
        pq.write_table(run_sql(sql, tables), table_path(data_dir, table))
    return reference_rows(name, data_dir)


def find_nearest_safe_cities(register, sea_level):
    places = sorted(
        (p for p in register if p["elevation"] is not None), key=lambda p: p["id"]
    )
    safe_cities = [
        p for p in places if p["place_class"] == "city" and p["elevation"] > sea_level
    ]
    return {
        p["id"]: min(
            safe_cities, key=lambda c: brute_force.distance(p, c), default={}
        ).get("id")
        for p in places
        if not p["harbour"] and p["elevation"] <= sea_level
    }


def test_order_history(spark, tables, tmp_path):
    cutoffs = [cutoff for cutoff, in as_tuples(run_sql(RELEASE_CUTOFFS_SQL, tables))]
    bounds = [None, *cutoffs, None]
    orders = defaultdict(dict)
    for version, cutoff in enumerate(["1900-01-01", *cutoffs]):
        queries = MAP_SNAPSHOT_SQL.format(cutoff), SAMPLES_SNAPSHOT_SQL.format(cutoff)
        for leg in get_expected_for_snapshot(
            "evacuation_plan_corrected", tables, tmp_path, *queries
        ):
            orders[leg["id"], leg["by_sea"]][version] = (
                leg["destination_id"],
                leg["num_evacuees"],
            )
    expected = []
    for key, by_version in orders.items():
        for order, (first, *rest) in groupby(range(len(cutoffs) + 1), by_version.get):
            if order:
                expected.append(
                    (*key, bounds[first], bounds[first + len(rest) + 1], *order)
                )
    assert_same_rows(evacuation_order_history(spark, tables), expected)


def test_order_history_does_not_shuffle_skewed_cell(
    spark, crowded_tables, largest_shuffle
):
    actual, shuffled_rows = largest_shuffle(
        lambda: as_tuples(evacuation_order_history(spark, crowded_tables))
    )
    assert_same_rows(
        actual,
        [(town, False, timestamp_at_hour(168), None, None, 8) for town in range(1, 40)],
    )
    assert shuffled_rows < 400


def test_order_history_writes_only_requested_release(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        map_elements=[make_node(1, 0.0, 0.0, place="town", population="8")],
        elevation_samples=[sample(0.0, 0.0, 12)],
        elevation_updates=[
            make_elevation_update(1, 0.0, 0.0, 13, at=0),
            make_elevation_update(2, 0.0, 0.0, 5, at=168),
        ],
    )
    actual = evacuation_order_history(
        spark, data_dir, only_release="2024-01-15", output_dir=data_dir
    )
    assert_same_rows(
        actual,
        [
            (1, False, None, timestamp_at_hour(168), None, 8),
            (1, False, timestamp_at_hour(336), None, None, 8),
        ],
    )
    assert [path.name for path in tmp_path.glob("plans/*")] == ["2024-01-15.orc"]


def test_box_audit(spark, tables, tmp_path):
    register = {
        place["id"]: place for place in reference_rows("place_register", tables)
    }
    completed_ids = {
        r["run_id"]
        for r in reference_rows("evacuation_batch_runs", tables)
        if r["status"] == "done"
    }
    expected = []
    for run_id, sea_level, _, *bbox, _ in as_tuples(run_sql("FROM flood_runs", tables)):
        if run_id not in completed_ids:
            continue
        south, north, west, east = bbox = list(map(float, bbox))
        queries = "FROM map_elements", SAMPLES_IN_BBOX_SQL.format(*bbox)
        regional_plan = find_nearest_safe_cities(
            get_expected_for_snapshot("place_register", tables, tmp_path, *queries),
            int(sea_level),
        )
        global_plan = find_nearest_safe_cities(register.values(), int(sea_level))
        ids_in_bbox = global_plan.keys() & {
            n
            for n, p in register.items()
            if south < p["lat"] < north and west < p["lon"] < east
        }
        misrouted = [
            n
            for n in global_plan.keys() & regional_plan
            if global_plan[n] != regional_plan[n]
        ]
        population = sum(register[n]["population"] or 0 for n in misrouted)
        required_places = [
            register[n]
            for src in ids_in_bbox
            for n in (src, global_plan[src])
            if n is not None
        ]
        axes = ([p[axis] for p in required_places] for axis in ("lat", "lon"))
        extent = [agg(values, default=None) for values in axes for agg in (min, max)]
        missed = ids_in_bbox - regional_plan.keys()
        expected.append(
            (
                run_id,
                len(regional_plan),
                len(missed),
                len(misrouted),
                population,
                *extent,
            )
        )
    assert_same_rows(evacuation_box_audit(spark, tables), expected)


def test_box_audit_detects_safe_city_excluded_on_bbox_boundary(spark, tmp_path):
    places = [(1, 0.0, "town", 0), (2, 1.0, "city", 20), (3, -2.0, "city", 20)]
    data_dir = write_dataset(
        tmp_path,
        map_elements=[
            make_node(n, 0.0, lon, place=kind, population="8")
            for n, lon, kind, _ in places
        ],
        elevation_samples=[
            sample(0.0, lon, elevation) for _, lon, _, elevation in places
        ],
        flood_runs=[request(7, "12", "map_elements", "-1", "1", "-3", "1", "out")],
    )
    extract = spark.read.parquet(table_path(data_dir, "map_elements"))
    extract.write.orc(f"{data_dir}/map_elements.orc")
    actual = evacuation_box_audit(
        spark, data_dir, extract_root=data_dir, output_dir=data_dir
    )
    assert_same_rows(actual, [(7, 1, 0, 1, 8, 0.0, 0.0, 0.0, 1.0)])
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/run_7.parquet"), [(1, None, 8, False, 3, 2)]
    )
