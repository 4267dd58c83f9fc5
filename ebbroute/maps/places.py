"""Settlements and harbours, both as raw extracted rows and as a cleaned register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, when

from ebbroute.defaults import SEA_LEVEL, SETTLEMENT_CLASSES
from ebbroute.functions.cells import CELL, STANDARD_GRID, Grid
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import (
    WORLD,
    BoundingBox,
    has_finite_position,
    has_valid_position,
)
from ebbroute.functions.tags import (
    parse_population,
    is_place,
    tag,
    tag_is,
    parse_integer,
)
from ebbroute.maps.elements import get_current_elements
from ebbroute.sources.datasets import read_configured_dataset, overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import with_elevation, with_grid_elevation, with_terrain
from ebbroute.workspace import stage, work_folder

# Config key for the `place_register` output, which downstream jobs read instead of the raw inputs.
REGISTER_PATH_CONF = "spark.ebbroute.placeRegister"
_PLACE_SCHEMA = (
    "id bigint, name string, place_class string, population int, lat double, lon double, "
    "harbour boolean, elevation double"
)


def extract_places(
    elements: DataFrame, classes: Sequence[str] = SETTLEMENT_CLASSES
) -> DataFrame:
    """Return every row that has a position and is tagged as a harbour or a populated settlement.

    Rows are not deduplicated, so duplicates, old versions and deletions are all included. Any
    `harbour` tag, even 'no', marks a settlement as a harbour.
    """
    return elements.filter(has_finite_position() & is_place(classes)).select(
        "id",
        tag("name").alias("name"),
        parse_integer(tag("population")).alias("population"),
        "lat",
        "lon",
        (tag("place") == "city").alias("city"),
        tag("harbour").isNotNull().alias("harbour"),
    )


def is_registrable() -> Column:
    """Return whether a node's tags and position qualify it for the register."""
    return has_valid_position() & is_place()


def place_columns() -> list[Column]:
    """Return the register columns that are derived from a node's own row."""
    place_class = when(tag("place").isin(*SETTLEMENT_CLASSES), tag("place")).otherwise(
        "other"
    )
    return [
        tag("name").alias("name"),
        place_class.alias("place_class"),
        parse_population().alias("population"),
        col("lat"),
        col("lon"),
        tag_is("harbour", "yes").alias("harbour"),
    ]


def is_settlement() -> Column:
    """Return whether a registered place is a settlement rather than only a harbour."""
    return expr("place_class != 'other'")


def get_current_places(elements: DataFrame) -> DataFrame:
    """Return one row per node whose current version is a settlement or a harbour."""
    return get_current_elements(
        elements, "node", is_registrable(), *place_columns(), rare=True
    )


def with_flood_flags(places: DataFrame, sea_level: int | Column) -> DataFrame:
    """Add the `safe_city` and `unsafe` flags. Both are false when the elevation is null."""
    elevation = col("elevation")
    safe_city = expr("place_class = 'city'") & (elevation > sea_level)
    unsafe = expr("NOT harbour") & (elevation <= sea_level)
    flags = {"safe_city": safe_city.eqNullSafe(True), "unsafe": unsafe.eqNullSafe(True)}
    return places.withColumns(flags)


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_register`, but without elevation and flags, so no elevation samples are read."""
    if (
        stored := read_configured_dataset(spark, REGISTER_PATH_CONF, _PLACE_SCHEMA)
    ) is not None:
        return stored.drop("elevation")
    return get_current_places(read_table(spark, data_dir, "map_elements"))


def read_register(
    spark: SparkSession,
    data_dir: str,
    sea_level: int = SEA_LEVEL,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Return the current places with their cell's elevation and their flood flags at `sea_level`.

    Reads the stored register if its path is configured, and otherwise builds it from `data_dir`.
    Pass the cleaned `grid` if it is already available, to avoid reading the samples again.
    """
    places = read_configured_dataset(spark, REGISTER_PATH_CONF, _PLACE_SCHEMA)
    if places is None:
        nodes = read_places(spark, data_dir)
        places = (
            with_terrain(nodes, data_dir)
            if grid is None
            else with_grid_elevation(nodes, grid)
        )
    return with_flood_flags(places.drop(*CELL), sea_level)


def stage_register(
    spark: SparkSession, data_dir: str, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Like `read_register`, but stage the result for reuse unless the register is already stored."""
    register = read_register(spark, data_dir, sea_level)
    return register if spark.conf.get(REGISTER_PATH_CONF, None) else stage(register)


def places_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract settlements and harbours from the raw map tags, one row per matching input row."""
    return extract_places(read_table(spark, data_dir, "map_elements"))


def places_with_elevation(
    spark: SparkSession,
    data_dir: str,
    *,
    box: BoundingBox = WORLD,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Enrich each extracted place with its cell's mean elevation, or null if it has no samples.

    The bounding box filters only the samples and never removes a place.
    """
    samples = read_table(spark, data_dir, "elevation_samples").filter(box.contains())
    return with_elevation(places_extracted(spark, data_dir), samples, grid).drop(
        *grid.key
    )


def geodesic_cell_elevation(
    spark: SparkSession, data_dir: str, *, resolution: int = 9
) -> DataFrame:
    """Enrich each extracted place with its H3 cell (integer and hex) and the cell's mean elevation.

    H3 cells have nearly the same area everywhere, and other geospatial tools support their ids.
    """
    samples = read_table(spark, data_dir, "elevation_samples").filter(WORLD.contains())
    places = with_elevation(
        places_extracted(spark, data_dir), samples, GeodesicGrid(resolution)
    )
    return places.withColumn("cell_address", lower(F.hex("cell")))


def place_register(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned register, one row per place, as input for the planning jobs.

    They read it, at any sea level, if `spark.ebbroute.placeRegister` is set to its path.
    """
    places = with_terrain(
        get_current_places(read_table(spark, data_dir, "map_elements")), data_dir
    )
    path = f"{work_folder(spark, output_dir)}/place_register.parquet"
    return overwrite_dataset(with_flood_flags(places.drop(*CELL), sea_level), path)


def frequent_place_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.004
) -> DataFrame:
    """Find the names that occur in at least `min_share` of the named extracted rows.

    Planning by name keeps one place per name, so it drops the most places for these names.
    Partial aggregation before the shuffle keeps exact counts affordable.
    """
    named_places = places_extracted(spark, data_dir).filter("name IS NOT NULL")
    counts = stage(named_places.groupBy("name").agg(count("*").alias("estimated_rows")))
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(col("estimated_rows") >= min_share * total_rows)
