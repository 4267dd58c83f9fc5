"""Tests for the physical plan properties that jobs rely on for very large or skewed inputs."""

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, col, expr, lit, pmod, spark_partition_id

from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import LOWLANDS
from ebbroute.maps.places import places_extracted, read_places, read_register
from ebbroute.operators.blocks import group_by_block
from ebbroute.operators.lookup import look_up, prefilter_by_distance
from ebbroute.operators.nearest import join_nearest
from ebbroute.operators.ordered import (
    assign_range_slices,
    min_rows_per_group,
    repeat_rows,
    top_n_per_group,
    with_lead,
    with_prefix_sum,
)
from ebbroute.operators.polygons import points_in_polygons
from ebbroute.plans.scenarios import cell_size_sensitivity
from ebbroute.sources.inputs import read_heights, read_table, table_path
from ebbroute.terrain.grid import cell_means, read_valid_samples, with_elevation
from ebbroute.terrain.spikes import find_spike_cells
from ebbroute.workspace import BROADCAST_ROWS_CONF, limit_partition_size
from tests.comparing import assert_same_rows, as_tuples
from tests.worlds import make_node, sample, write_dataset

NO_BROADCAST_CONF = {BROADCAST_ROWS_CONF: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys, configured):
    def explain(df):
        with configured({"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, num_rows):
    """Create a DataFrame of `id` and `key` in which a third of the rows share one key."""
    return spark.range(num_rows).withColumn("key", expr("if(id % 3 = 0, 0, id % 1000)"))


def test_scans_push_down_bbox_filters_and_prune_columns(spark, small_tables, plan_of):
    plan = plan_of(
        read_heights(spark, table_path(small_tables, "elevation_samples"), LOWLANDS)
    )
    assert "GreaterThan(lat,50.0)" in plan and "LessThan(lat,54.0)" in plan
    assert "GreaterThan(lon,3.0)" in plan and "LessThan(lon,8.0)" in plan
    assert "tile_id" not in plan
    assert "members" not in plan_of(places_extracted(spark, small_tables))


def test_samples_are_prefiltered_only_when_places_fit_broadcast_threshold(
    spark, small_tables, plan_of, configured
):
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_of(read_register(spark, small_tables))
    )
    with configured(NO_BROADCAST_CONF):
        assert "Broadcast" not in plan_of(read_register(spark, small_tables))


def test_read_places_applies_semi_join_before_shuffle(spark, small_tables, plan_of):
    plan = plan_of(read_places(spark, small_tables))
    assert re.search(
        "Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi", plan, re.DOTALL
    )


def test_points_in_polygons_splits_skewed_tile_across_partitions(spark):
    points = spark.range(20_000).selectExpr("0.3 + id * 1e-9D AS lat", "0.3D AS lon")
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    polygons = spark.createDataFrame(
        [(1, ring)], "area int, ring array<struct<lat:double,lon:double>>"
    )
    partition_counts = (
        points_in_polygons(points, polygons).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in as_tuples(partition_counts)]
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_geodesic_cell_means_use_one_shuffle_and_no_python_udfs(
    spark, small_tables, plan_of
):
    plan = plan_of(
        cell_means(read_table(spark, small_tables, "elevation_samples"), GeodesicGrid())
    )
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_distance_prefilter_preserves_geodesic_means(spark):
    """Cover samples near both poles, across the antimeridian, and on a mid-latitude coast."""
    north = col("id") * 37 % 1009 / 20_000
    east = col("id") * 101 % 997 / 997 - 0.5
    lats = array(90 - north / 2, north / 2 - 90, north, 52 + north)
    lons = array(360 * east, 360 * east, pmod(east / 20, lit(360)) - 180, 4 + east / 20)
    region = col("id") % 4
    samples = spark.range(8000).withColumns(
        {"lat": lats[region], "lon": lons[region], "elevation": col("id").cast("int")}
    )
    points = samples.filter("id % 401 = 0").drop("elevation")
    grid = GeodesicGrid()
    expected = grid.assign(points).join(cell_means(samples, grid), "cell")[
        "id", "elevation"
    ]
    assert_same_rows(with_elevation(points, samples, grid)["id", "elevation"], expected)
    assert prefilter_by_distance(samples, points, grid.width_km).count() < 6000


def test_large_lookup_uses_skew_join_for_hot_key(spark, plan_of, configured):
    with configured(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        df = create_skewed_df(spark, 200_000)
        joined = look_up(
            df, df, ["key"], lambda lookup_df: lookup_df.groupBy("key").count()
        )
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined)


def test_cells_without_places_are_not_shuffled(
    spark, configured, largest_shuffle, tmp_path
):
    towns = [make_node(i, i / 8, 0.0, place="town", population="8") for i in range(40)]
    samples = [sample(0.0, i / 128, 3) for i in range(4000)]
    data_dir = write_dataset(tmp_path, map_elements=towns, elevation_samples=samples)
    with configured(NO_BROADCAST_CONF | {BROADCAST_ROWS_CONF: 100}):
        result, max_shuffle_rows = largest_shuffle(
            lambda: as_tuples(cell_size_sensitivity(spark, data_dir))
        )
    assert_same_rows(result, [(size, 39, 0, 1, 8, 0) for size in (16, 64, 256, 1024)])
    assert max_shuffle_rows < 400


def test_large_lookup_matches_join_keys_of_different_types(spark, configured):
    df = spark.range(300)
    lookup_df = spark.range(0, 900, 3).selectExpr("int(id) AS id", "1 AS found")
    with configured({BROADCAST_ROWS_CONF: 100}):
        assert look_up(df, lookup_df, ["id"]).filter("found = 1").count() == 100


def test_limit_partition_size_scales_and_restores_shuffle_partitions(spark):
    def get_shuffle_partitions():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))

    original_partitions = get_shuffle_partitions()
    with limit_partition_size(spark, 10**9):
        assert get_shuffle_partitions() == 2000
    assert get_shuffle_partitions() == original_partitions


def test_join_nearest_runs_in_parallel_and_sorts_twice_regardless_of_depth(
    spark, plan_of
):
    points = spark.range(5000).selectExpr("id", "id % 70 / 9 AS lat", "id / 700 AS lon")
    result = join_nearest(points, points.withColumnRenamed("id", "target"))
    plan = plan_of(result)
    assert plan.count("BroadcastHashJoin") == 3 and plan.count("Sort [") == 2
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert (
        result.filter("id = target").select(spark_partition_id()).distinct().count() > 1
    )


def test_find_spike_cells_sorts_each_histogram_once(spark, small_tables, plan_of):
    plan = plan_of(find_spike_cells(read_valid_samples(spark, small_tables)))
    assert "SortAggregate" not in plan and plan.count("- Sort ") == 1
    between_shuffle_and_sort = plan.split("- Sort ")[1].split("- Exchange ")[0]
    assert "Generate" not in between_shuffle_and_sort


def test_group_by_block_uses_one_partition_per_block(spark):
    sizes = group_by_block(
        spark.range(900).selectExpr("int(id % 9) AS block"), 9
    ).count()
    assert len(set(as_tuples(sizes.select(spark_partition_id())))) == 9


def test_rank_filters_apply_before_shuffle(spark, plan_of):
    df = create_skewed_df(spark, 10)
    for ranked in (
        top_n_per_group(df, ["key"], ["id"], 3),
        min_rows_per_group(df, ["key"], ["id"]),
    ):
        assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(ranked))


def test_lead_and_prefix_sum_split_hot_key_across_slices(spark, in_small_blocks):
    sliced = assign_range_slices(create_skewed_df(spark, 3000), "key", ["id"])
    lead_df = with_lead(sliced, "key", "id", "key", "next")
    prefix_sum_df = with_prefix_sum(lead_df, "key", ["id"], "id", "before")
    hot_key_df = prefix_sum_df.filter("key = 0")
    ids = [i for i in range(3000) if i % 3 == 0 or i % 1000 == 0]
    assert hot_key_df.select("slice").distinct().count() > 1
    expected = zip(ids, [*ids[1:], None], accumulate(ids, initial=0))
    assert_same_rows(hot_key_df.select("id", "next.id", "before"), expected)


def test_repeat_rows_splits_one_large_repeat_count_across_partitions(spark):
    repeat_counts = [("many", 2_000_001), ("one", 1)]
    df = repeat_rows(spark.createDataFrame(repeat_counts, "name string, copies bigint"))
    assert_same_rows(df.groupBy("name").count(), [("many", 2_000_001), ("one", 1)])
    assert (
        max(size for _, size in as_tuples(df.groupBy(spark_partition_id()).count()))
        <= 400_000
    )


def test_repeat_rows_spreads_many_moderate_repeat_counts_across_partitions(spark):
    df = repeat_rows(
        spark.range(2000, numPartitions=1).selectExpr("id", "1000L AS copies")
    )
    sizes = [size for _, size in as_tuples(df.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == 2_000_000 and max(sizes) <= 400_000
