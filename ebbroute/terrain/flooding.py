"""Sea level rise analysis: flooded area, shoreline, flood zones, islands and sheltered places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    count,
    count_if,
    isnull,
    least,
    lit,
    radians,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import (
    CELL,
    CELLS_PER_DEGREE,
    SQUARE,
    STANDARD_GRID,
    cell_centre,
    square_columns,
)
from ebbroute.maps.places import is_settlement, read_places
from ebbroute.operators.raster import (
    SIDE_OFFSETS,
    node_to_cell,
    neighbourhoods,
    spill_levels,
    with_regions,
)
from ebbroute.terrain.grid import is_sea, read_grid
from ebbroute.workspace import stage

KM_PER_DEGREE = 111.195


def _read_places_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return STANDARD_GRID.assign(read_places(spark, data_dir))


def flooded_area_and_volume(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Compute the land area at or below sea level and its water volume per one-degree square."""
    land_cells = read_grid(spark, data_dir).filter(~is_sea()).withColumns(cell_centre())
    area = (KM_PER_DEGREE / CELLS_PER_DEGREE) ** 2 * cos(radians("lat"))
    is_flooded = F.col("elevation") <= sea_level
    return (
        land_cells.withColumns(square_columns())
        .groupBy(*SQUARE)
        .agg(
            F.sum(area).alias("land_km2"),
            count_if(is_flooded).alias("flooded_cells"),
            total(area, is_flooded).alias("flooded_km2"),
            total(area * (sea_level - F.col("elevation")) / 1000, is_flooded).alias(
                "water_km3"
            ),
        )
    )


def future_shoreline(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Return the new shoreline: the dry cells that share a side with a flooded cell."""
    neighbours = neighbourhoods(read_grid(spark, data_dir), "elevation", SIDE_OFFSETS)
    min_neighbour = least(*SIDE_OFFSETS)
    flooded_sides = sum(
        when(F.col(side) <= sea_level, 1).otherwise(0) for side in SIDE_OFFSETS
    )
    return neighbours.filter(
        (F.col("elevation") > sea_level) & (min_neighbour <= sea_level)
    ).select(
        *CELL,
        "elevation",
        flooded_sides.alias("flooded_sides"),
        sum(isnull(side).cast("int") for side in SIDE_OFFSETS).alias("unknown_sides"),
        min_neighbour.alias("lowest_neighbour"),
    )


def flood_zones(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Group flooded cells into zones (4-connected components) and sum the population of each.

    A zone is identified by its minimum cell, ordered by row and then column.
    """
    place_stats = (
        _read_places_with_cells(spark, data_dir)
        .filter("NOT harbour")
        .groupBy(*CELL)
        .agg(count("*").alias("places"), F.sum("population").alias("people"))
    )
    flooded_cells = read_grid(spark, data_dir).filter(F.col("elevation") <= sea_level)
    cells = with_regions(
        flooded_cells.select(*CELL, "elevation").join(place_stats, CELL, "left")
    )
    row, col = node_to_cell("region")
    return cells.groupBy(row.alias("zone_row"), col.alias("zone_col")).agg(
        count("*").alias("cells"),
        F.min("elevation").alias("lowest"),
        total("places").alias("unsafe_places"),
        total("people").alias("evacuees"),
    )


def dry_islands(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Group dry cells into islands (connected components) and return the inhabited ones.

    Evacuation plans skip dry settlements even when surrounded by water. An island is flagged
    `stranded` if it has neither a safe city nor a harbour. Islands are keyed like flood zones.
    """
    aggregations = {
        "settlements": count_if(is_settlement()),
        "population": total("population", is_settlement()),
        "safe_cities": F.expr("count_if(place_class = 'city')"),
        "harbours": count_if("harbour"),
    }
    place_stats = (
        _read_places_with_cells(spark, data_dir)
        .groupBy(*CELL)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    dry_cells = read_grid(spark, data_dir).filter(F.col("elevation") > sea_level)
    row, col = node_to_cell("region")
    return (
        with_regions(
            dry_cells.select(*CELL, "elevation").join(place_stats, CELL, "left")
        )
        .groupBy(row.alias("island_row"), col.alias("island_col"))
        .agg(
            count("*").alias("cells"),
            F.max("elevation").alias("highest"),
            *(total(name).alias(name) for name in aggregations),
        )
        .filter("settlements > 0")
        .withColumn("stranded", F.expr("safe_cities + harbours = 0"))
    )


def flood_onset_level(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Compute the minimum sea level at which water can reach each place across the terrain.

    A place is `sheltered` if it lies at or below `sea_level` but is unreachable from the sea.
    """
    places = stage(_read_places_with_cells(spark, data_dir).select("id", *CELL))
    place_cells = places.select(*CELL, lit(True).alias("wanted")).distinct()
    grid = read_grid(spark, data_dir).select(
        *CELL, "elevation", is_sea().alias("source")
    )
    cells = stage(grid.join(place_cells, CELL, "left").fillna(False, ["wanted"]))
    levels = cells.filter("wanted").join(spill_levels(cells), CELL, "left")
    is_reachable = (F.col("level") <= sea_level).eqNullSafe(True)
    return places.join(stage(levels), CELL).select(
        "id",
        "elevation",
        F.col("level").alias("onset_level"),
        ((F.col("elevation") <= sea_level) & ~is_reachable).alias("sheltered"),
    )
