"""Flood exposure of places and population by one-degree square, district and admin region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.geometry import POSITION
from ebbroute.functions.tags import tag, tag_is
from ebbroute.maps.elements import get_current_elements, explode_way_points
from ebbroute.maps.places import is_settlement, read_register
from ebbroute.operators.hierarchy import reachable_totals
from ebbroute.operators.polygons import points_in_polygons
from ebbroute.sources.inputs import read_table
from ebbroute.workspace import stage


def flood_exposure_rollup(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Aggregate exposed settlements and population by one-degree square and place class.

    Subtotal and grand total rows use 'all' for the square, the class or both.
    """
    settlements = read_register(spark, data_dir, sea_level).filter(is_settlement())
    return (
        settlements.withColumn("square", concat_ws(":", floor("lat"), floor("lon")))
        .cube("square", "place_class")
        .agg(
            count("*").alias("places"),
            total("population").alias("population"),
            count_if("unsafe").alias("unsafe_places"),
            total("population", col("unsafe")).alias("evacuees"),
            count_if(isnull("elevation")).alias("without_elevation"),
        )
        .fillna("all", ["square", "place_class"])
        .withColumn("evacuee_share", try_divide("evacuees", "population"))
    )


def get_district_boundaries(elements: DataFrame) -> DataFrame:
    """Return (district_id, name, ring) for closed administrative ways with no missing positions."""
    is_closed = expr("size(nds) >= 4 AND get(nds.ref, 0) = try_element_at(nds.ref, -1)")
    is_district = tag_is("boundary", "administrative") & is_closed
    columns = (tag("name").alias("name"), col("nds.ref").alias("nodes"))
    ring = expr("sort_array(collect_list(struct(step, lat, lon))) AS ring")
    return (
        explode_way_points(
            get_current_elements(elements, "way", is_district, *columns), elements
        )
        .groupBy(col("id").alias("district_id"), "name")
        .agg(ring, expr("every(lat IS NOT NULL) AS is_whole"))
        .filter("is_whole")
        .drop("is_whole")
    )


def _aggregate_by_position(settlements: DataFrame) -> DataFrame:
    """Pre-aggregate settlement metrics so the point-in-polygon test runs once per position."""
    return settlements.groupBy(*POSITION).agg(
        count("*").alias("places"),
        count_if("unsafe").alias("unsafe_places"),
        total("population", col("unsafe")).alias("evacuees"),
    )


def district_exposure(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Count settlements and evacuees within each district boundary, including empty districts."""
    districts = stage(
        get_district_boundaries(read_table(spark, data_dir, "map_elements"))
    )
    settlements = read_register(spark, data_dir, sea_level).filter(is_settlement())
    metrics = (
        points_in_polygons(_aggregate_by_position(settlements), districts.drop("name"))
        .groupBy("district_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("places", "unsafe_places", "evacuees")
            )
        )
    )
    return districts.drop("ring").join(metrics, "district_id", "left").fillna(0)


def _hierarchy_node(kind: Column | str, id_col: str) -> Column:
    """Build a composite node key, since ids can collide across regions, districts and parts."""
    return struct(lit(kind).alias("kind"), col(id_col).alias("id"))


def region_tree_exposure(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Roll up evacuees from districts through the region hierarchy.

    Districts overlap and regions share children, so a plain sum would double count. To avoid this,
    a level of disjoint parts is added below the districts. Each part groups the positions that
    fall in the same set of districts.
    """
    elements = read_table(spark, data_dir, "map_elements")
    districts = stage(get_district_boundaries(elements).drop("name"))
    is_region = tag_is("boundary", "administrative")
    subareas = expr("filter(members, m -> m.role = 'subarea') AS subareas")
    regions = get_current_elements(
        elements, "relation", is_region, tag("name").alias("name"), subareas
    )
    regions = stage(regions.withColumnRenamed("id", "region_id"))

    unsafe = read_register(spark, data_dir, sea_level).filter("unsafe")
    part_id = bit_xor(xxhash64("district_id")).over(Window.partitionBy(*POSITION))
    sum_exprs = [F.sum(name).alias(name) for name in ("unsafe_places", "evacuees")]
    matched = points_in_polygons(_aggregate_by_position(unsafe), districts).withColumn(
        "part", part_id
    )
    parts = stage(matched.groupBy("district_id", "part").agg(*sum_exprs))

    region = _hierarchy_node("relation", "region_id")
    district = _hierarchy_node("way", "district_id")
    areas = regions.select(region.alias("node"), lit(0).alias("districts")).union(
        districts.select(district, lit(1))
    )
    metrics = parts.select(
        _hierarchy_node("part", "part").alias("node"), "unsafe_places", "evacuees"
    )
    children = regions.select(region.alias("a"), inline("subareas"))
    edges = (
        children.select("a", _hierarchy_node(col("type"), "ref").alias("b"))
        .join(areas, col("b") == col("node"), "left_semi")
        .union(parts.select(district, _hierarchy_node("part", "part")))
    )
    totals = reachable_totals(areas.unionByName(metrics.distinct(), True), edges)
    region_nodes = regions.select("region_id", "name", region.alias("node"))
    return region_nodes.join(totals, "node").drop("node").fillna(0)
