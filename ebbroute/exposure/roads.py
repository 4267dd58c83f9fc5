"""Road network analysis: flooded segments, evacuation routes, closures and isolated settlements."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    nullif,
    struct,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.geometry import planar_distance
from ebbroute.functions.tags import tag
from ebbroute.maps.elements import get_current_elements, explode_way_points
from ebbroute.maps.places import is_settlement, read_register
from ebbroute.operators.graphs import (
    BOTTLENECK_METRIC,
    connected_components,
    nearest_origins,
    shortest_path_forest,
)
from ebbroute.operators.hierarchy import subtree_totals
from ebbroute.operators.lookup import join_summary
from ebbroute.operators.nearest import join_nearest
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import stage_grid, with_grid_elevation, with_terrain
from ebbroute.workspace import stage, stage_table


def get_road_points(elements: DataFrame) -> DataFrame:
    """Return the `explode_way_points` rows for current ways that have a `highway` tag."""
    columns = (tag("highway").alias("highway"), col("nds.ref").alias("nodes"))
    return explode_way_points(
        get_current_elements(elements, "way", tag("highway").isNotNull(), *columns),
        elements,
    )


def with_segments(points: DataFrame, sea_level: int | None = None) -> DataFrame:
    """Add the `next` point and the segment `length` to each road point.

    The length is null unless the endpoints are distinct nodes with known positions, so gaps are
    never bridged. If `sea_level` is given, points must have an `elevation` column, and a segment
    is flagged as `flooded` when either endpoint is at or below that level.
    """
    road_window = Window.partitionBy("id").orderBy("step")
    points = points.withColumn(
        "next", lead(struct("node", "lat", "lon")).over(road_window)
    )
    length = planar_distance("lat", "lon", "next.lat", "next.lon")
    columns = {"length": when(expr("node != next.node"), length)}
    if sea_level is not None:
        min_elevation = least("elevation", lead("elevation").over(road_window))
        columns["flooded"] = (min_elevation <= sea_level).eqNullSafe(True)
    return points.withColumns(columns)


def _segments_to_edges(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("node AS a", "next.node AS b", "length", "lat", "lon")


def _undirected_edge_key(*endpoint_cols: str) -> dict[str, Column]:
    return {"low": least(*endpoint_cols), "high": greatest(*endpoint_cols)}


def _with_entry_node(places: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `entry_node`, the segment endpoint nearest to each place."""
    endpoints = segments.selectExpr("inline(array(struct(node, lat, lon), next))")
    entry_nodes = stage_table(
        endpoints.groupBy("lat", "lon").agg(F.min("node").alias("entry_node"))
    )
    return join_nearest(places, entry_nodes).drop("distance")


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    points = get_road_points(read_table(spark, data_dir, "map_elements")).drop(
        "highway"
    )
    return stage_table(with_segments(points).filter("length IS NOT NULL"))


def _get_route_endpoints(
    register: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unsafe places with their `entry_node`, and safe cities as graph search origins."""
    endpoints = register.filter("unsafe OR safe_city")
    endpoints = endpoints.select(
        "id", "unsafe", "population", "elevation", "lat", "lon"
    )
    places = stage(_with_entry_node(endpoints, segments))
    cities = places.filter("NOT unsafe").selectExpr(
        "entry_node AS node", "id AS origin"
    )
    return places.filter("unsafe"), cities


def flooded_roads(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Compute total and flooded segment counts and lengths (in degrees) for each road."""
    points = with_terrain(
        get_road_points(read_table(spark, data_dir, "map_elements")), data_dir
    )
    flooded_length = when(col("flooded"), col("length"))
    return (
        with_segments(points, sea_level)
        .groupBy("id", "highway")
        .agg(
            count("length").alias("segments"),
            count(flooded_length).alias("flooded_segments"),
            total("length").alias("total_length"),
            total(flooded_length).alias("flooded_length"),
        )
    )


def road_evacuation_distances(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Route each unsafe place to the nearest safe city on the pre-flood road network.

    Uses a single multi-source search, so the cost does not grow with the number of cities.
    """
    segments = _read_segments(spark, data_dir)
    unsafe, cities = _get_route_endpoints(
        read_register(spark, data_dir, sea_level), segments
    )
    routes = nearest_origins(
        _segments_to_edges(segments), cities, unsafe.selectExpr("entry_node AS node")
    )
    routes = routes.selectExpr(
        "node AS entry_node", "origin AS destination_id", "distance AS road_distance"
    )
    return unsafe.join(routes, "entry_node", "left").select("id", *routes.columns)


def road_segment_loads(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Count the places and evacuees whose shortest evacuation route uses each road segment.

    Routes form shortest-path trees rooted at the safe cities, so loads are computed as subtree
    sums without enumerating paths. Segments between the same two nodes are deduplicated and
    attributed to the road with the lowest id.
    """
    segments = _read_segments(spark, data_dir)
    unsafe, cities = _get_route_endpoints(
        read_register(spark, data_dir, sea_level), segments
    )
    forest = stage_table(
        shortest_path_forest(_segments_to_edges(segments), cities, tree="city")
    )
    departures = unsafe.selectExpr(
        "entry_node AS node", "1 AS places", "coalesce(population, 0) AS evacuees"
    )
    roads = (
        segments.withColumns(_undirected_edge_key("node", "next.node"))
        .groupBy("low", "high")
        .agg(F.min("id").alias("road_id"), F.min("length").alias("length"))
    )
    loads = subtree_totals(departures, forest, tree="city").join(forest, "node")
    loads = loads.withColumns(_undirected_edge_key("node", "up")).join(
        roads, ["low", "high"]
    )
    return loads.selectExpr(
        "node AS from_node", "up AS to_node", "road_id", "length", "places", "evacuees"
    )


def road_closing_levels(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Find the sea level at which each unsafe place loses road access to all safe cities.

    A route closes when its lowest node floods, and nodes without an elevation never flood.
    `closing_level` is null if there is no route or if some route never closes. `leave_early` flags
    places whose routes all close before the place itself floods.
    """
    grid = stage_grid(spark, data_dir)
    points = get_road_points(read_table(spark, data_dir, "map_elements")).drop(
        "highway"
    )
    points = with_grid_elevation(points, grid).fillna(math.inf, ["elevation"])
    next_elevation = lead("elevation").over(Window.partitionBy("id").orderBy("step"))
    segments = stage(
        with_segments(points)
        .withColumn("ahead", next_elevation)
        .filter("length IS NOT NULL")
    )
    unsafe, cities = _get_route_endpoints(
        read_register(spark, data_dir, sea_level, grid), segments
    )

    depth_edges = _segments_to_edges(
        segments.withColumn("length", -least("elevation", "ahead"))
    )
    entry_nodes = unsafe.selectExpr("entry_node AS node")
    merged_origins = cities.selectExpr("node", "0L AS origin")
    endpoints = segments.selectExpr(
        "stack(2, node, elevation, next.node, ahead) AS (node, height)"
    )
    closing_levels = (
        nearest_origins(depth_edges, merged_origins, entry_nodes, BOTTLENECK_METRIC)
        .join(endpoints, "node")
        .groupBy(col("node").alias("entry_node"))
        .agg(expr("min(least(-distance, height)) AS level"))
    )
    return join_summary(unsafe, closing_levels, ["entry_node"]).select(
        *("id", "elevation", "entry_node"),
        isnotnull("level").alias("reachable"),
        nullif("level", lit(math.inf)).alias("closing_level"),
        expr("(level < elevation) IS TRUE AS leave_early"),
    )


def road_cut_off_places(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Flag settlements that stay dry but have no dry route to any safe city.

    `network_id` is the lowest node id in the settlement's connected component of dry roads.
    """
    elements = read_table(spark, data_dir, "map_elements")
    grid = stage_grid(spark, data_dir)
    points = with_grid_elevation(get_road_points(elements).drop("highway"), grid)
    segments = stage(with_segments(points, sea_level).filter("length IS NOT NULL"))
    components = connected_components(
        _segments_to_edges(segments.filter("NOT flooded"))
    )

    register = read_register(spark, data_dir, sea_level, grid)
    dry_settlements = register.filter(is_settlement() & (col("elevation") > sea_level))
    settlements = stage(
        _with_entry_node(
            dry_settlements.select("id", "safe_city", "lat", "lon"), segments
        )
        .filter("entry_node IS NOT NULL")
        .join(components.withColumnRenamed("node", "entry_node"), "entry_node", "left")
        .withColumn("network_id", coalesce("component", "entry_node"))
    )
    city_counts = settlements.groupBy("network_id").agg(
        count_if("safe_city").alias("safe_cities")
    )
    return join_summary(settlements, city_counts, ["network_id"]).selectExpr(
        "id", "entry_node", "network_id", "safe_cities", "safe_cities = 0 AS cut_off"
    )
