"""Export flooded terrain as GeoJSON polygons for mapping tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import CELL, CELLS_PER_DEGREE
from ebbroute.operators.raster import node_to_cell, with_regions
from ebbroute.operators.rings import region_rings
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.terrain.grid import read_grid
from ebbroute.workspace import stage, work_folder

ZONE_KEY = ["zone_row", "zone_col"]


def _to_geojson_features(rings: DataFrame) -> DataFrame:
    position_sql = (
        f"array(c.cell_col / {CELLS_PER_DEGREE}, c.cell_row / {CELLS_PER_DEGREE})"
    )
    sortable_ring = expr(
        f"struct(area < 0, transform(corners, c -> {position_sql}) AS positions)"
    )
    return (
        rings.groupBy(*ZONE_KEY)
        .agg(sort_array(collect_list(sortable_ring))["positions"].alias("coordinates"))
        .selectExpr(
            "'Feature' AS type",
            "struct(zone_row, zone_col) AS properties",
            "struct('Polygon' AS type, coordinates) AS geometry",
        )
    )


def flood_map_polygons(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write flood zones as newline-delimited GeoJSON polygons with holes, and return their rings.

    The `outline` column lists the grid column and row of each ring vertex.
    """
    flooded_cells = (
        read_grid(spark, data_dir).filter(col("elevation") <= sea_level).select(*CELL)
    )
    zone_columns = dict(zip(ZONE_KEY, node_to_cell("region")))
    rings = stage(region_rings(with_regions(flooded_cells)).withColumns(zone_columns))
    path = f"{work_folder(spark, output_dir)}/flood_map.geojsonl"
    overwrite_dataset(_to_geojson_features(rings), path, "json")
    return rings.selectExpr(
        *ZONE_KEY,
        "corners[0].cell_row AS start_row",
        "corners[0].cell_col AS start_col",
        "area < 0 AS hole",
        "abs(area) AS enclosed_cells",
        "array_join(transform(corners, c -> c.cell_col || ' ' || c.cell_row), ',') AS outline",
    )
