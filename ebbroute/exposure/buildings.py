"""Flood exposure of buildings and key facilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, get, isnull, lit

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.geometry import has_valid_position
from ebbroute.functions.tags import tag
from ebbroute.maps.elements import get_current_elements, with_positions
from ebbroute.maps.places import with_flood_flags, get_current_places, is_settlement
from ebbroute.operators.nearest import join_nearest
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import with_terrain
from ebbroute.workspace import stage

# Values of the `amenity` tag for facilities that are essential to an evacuated area.
KEY_FACILITIES = (
    "hospital",
    "clinic",
    "pharmacy",
    "school",
    "shelter",
    "fire_station",
    "fuel",
)


def get_building_positions(elements: DataFrame) -> DataFrame:
    """Return (id, lat, lon) for each current building, using its first node's position.

    Buildings whose first node has no position are dropped.
    """
    ways = get_current_elements(
        elements, "way", tag("building") != "no", get("nds.ref", 0).alias("node")
    )
    return (
        with_positions(ways, elements)
        .filter("lat IS NOT NULL")
        .select("id", "lat", "lon")
    )


def flooded_buildings_by_place(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Count total and flooded buildings per settlement, even if its centre stays dry.

    Each building is assigned to the nearest settlement. Elevations for buildings and settlements
    are looked up in a single pass.
    """
    elements = read_table(spark, data_dir, "map_elements")
    settlements = get_current_places(elements).filter(is_settlement()).drop("name")
    points = settlements.unionByName(
        get_building_positions(elements), allowMissingColumns=True
    )
    points = stage(with_terrain(points, data_dir))

    settlements = with_flood_flags(points.filter("place_class IS NOT NULL"), sea_level)
    buildings = points.filter("place_class IS NULL").select(
        "id", "lat", "lon", "elevation"
    )
    counts = (
        join_nearest(
            buildings, settlements.selectExpr("id AS settlement", "lat", "lon")
        )
        .groupBy(col("settlement").alias("id"))
        .agg(
            count("*").alias("buildings"),
            count_if(col("elevation") <= sea_level).alias("flooded_buildings"),
            count_if(isnull("elevation")).alias("unknown_buildings"),
        )
    )
    return settlements.select("id", "unsafe").join(counts, "id", "left").fillna(0)


def flooded_facility_backups(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    kinds: Sequence[str] = KEY_FACILITIES,
) -> DataFrame:
    """Match each flooded key facility to the nearest dry facility of the same type."""
    is_facility = has_valid_position() & tag("amenity").isin(*kinds)
    columns = (tag("amenity").alias("amenity"), "lat", "lon")
    facilities = get_current_elements(
        read_table(spark, data_dir, "map_elements"), "node", is_facility, *columns
    )
    kind_index = array_position(lit(list(kinds)), col("amenity"))
    facilities = stage(
        with_terrain(facilities.withColumn("kind", kind_index), data_dir)
    )

    is_dry = col("elevation") > sea_level
    backups = facilities.filter(is_dry).selectExpr(
        "id AS backup_id", "kind", "lat", "lon"
    )
    nearest_backups = join_nearest(facilities.filter(~is_dry), backups, layer="kind")
    return nearest_backups.select("id", "amenity", "elevation", "backup_id", "distance")
