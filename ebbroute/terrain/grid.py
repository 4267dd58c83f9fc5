"""Aggregate raw or cleaned elevation samples into grids at one or more resolutions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from ebbroute.functions.cells import CELL, STANDARD_GRID, Grid, HexGrid, cell_columns
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import WORLD, BoundingBox
from ebbroute.operators.lookup import look_up, prefilter_by_distance
from ebbroute.sources.datasets import read_configured_dataset, overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.workspace import stage, work_folder

# Valid elevation range in metres. Values outside it are no-data sentinels.
LOWEST_GROUND, HIGHEST_GROUND = -500, 9000

# Config key for the `terrain_grid` output path, which downstream jobs read instead of the samples.
GRID_PATH_CONF = "spark.ebbroute.terrainGrid"
GRID_SCHEMA = (
    "cell_row bigint, cell_col bigint, samples bigint, elevation double, "
    "min_elevation int, max_elevation int"
)


def is_valid() -> Column:
    """Check that a sample's coordinates and elevation are in range; null if it has no elevation."""
    return expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 "
        f"AND elevation BETWEEN {LOWEST_GROUND} AND {HIGHEST_GROUND}"
    )


def is_sea() -> Column:
    """Check whether a cleaned grid cell is open sea, meaning all its samples are exactly 0."""
    return expr("min_elevation = 0 AND max_elevation = 0")


def valid_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a null or no-data elevation, or with invalid coordinates."""
    return samples.filter(is_valid())


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid elevation samples from `data_dir`."""
    return valid_samples(read_table(spark, data_dir, "elevation_samples"))


def cell_means(samples: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Compute the sample count and the mean of non-null `elevation` values per cell."""
    grouped = grid.assign(samples.select("lat", "lon", "elevation")).groupBy(*grid.key)
    return grouped.agg(count("*").alias("samples"), avg("elevation").alias("elevation"))


def build_grid(samples: DataFrame) -> DataFrame:
    """Build the cleaned grid: count, mean, min and max of the valid samples per standard cell."""
    return (
        STANDARD_GRID.assign(valid_samples(samples))
        .groupBy(*CELL)
        .agg(
            count("*").alias("samples"),
            avg("elevation").alias("elevation"),
            F.min("elevation").alias("min_elevation"),
            F.max("elevation").alias("max_elevation"),
        )
    )


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned grid from `GRID_PATH_CONF` if set, otherwise build it from `data_dir`."""
    if (
        stored_grid := read_configured_dataset(spark, GRID_PATH_CONF, GRID_SCHEMA)
    ) is not None:
        return stored_grid
    return build_grid(read_table(spark, data_dir, "elevation_samples"))


def stage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned grid's keys and `elevation`, staged for reuse unless already stored."""
    cells = read_grid(spark, data_dir).select(*CELL, "elevation")
    return cells if spark.conf.get(GRID_PATH_CONF, None) else stage(cells)


def with_elevation(
    points: DataFrame, samples: DataFrame, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Add each point's cell key and that cell's mean `elevation`, or null if it has no samples."""

    def average_by_cell(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*grid.key).agg(avg("elevation").alias("elevation"))

    elevations = samples.select("lat", "lon", "elevation")
    if isinstance(grid, GeodesicGrid):
        # Geodesic cell assignment is expensive, so first drop samples far from every point.
        points = stage(points)
        elevations = prefilter_by_distance(elevations, points, grid.width_km)
    enriched = look_up(
        grid.assign(points), grid.assign(elevations), grid.key, average_by_cell
    )
    return enriched.select(*points.columns, *grid.key, "elevation")


def with_grid_elevation(points: DataFrame, grid: DataFrame) -> DataFrame:
    """Add each point's standard cell key and its `elevation` from `grid`, or null if unmatched."""
    enriched = look_up(
        STANDARD_GRID.assign(points), grid.select(*CELL, "elevation"), CELL
    )
    return enriched.select(*points.columns, *CELL, "elevation")


def with_terrain(points: DataFrame, data_dir: str) -> DataFrame:
    """Add each point's standard cell key and its `elevation` in the grid returned by `read_grid`.

    If no stored grid is configured, only the cells that contain a point are aggregated.
    """
    spark = points.sparkSession
    if spark.conf.get(GRID_PATH_CONF, None):
        return with_grid_elevation(points, read_grid(spark, data_dir))
    return with_elevation(points, read_valid_samples(spark, data_dir))


def explode_coarser_cells(finest: int, sizes: Sequence[int]) -> Column:
    """Explode a `finest` grid cell into one (cells_per_degree, cell_row, cell_col) row per size."""
    if any(size < 1 or size > finest or size & (size - 1) for size in (finest, *sizes)):
        raise ValueError(
            "Cells per degree must be powers of two, so that the grids nest."
        )
    shifts = {size: (finest // size).bit_length() - 1 for size in sizes}
    cell_structs = ", ".join(
        f"struct({size} AS cells_per_degree, "
        f"shiftright(cell_row, {shift}) AS cell_row, shiftright(cell_col, {shift}) AS cell_col)"
        for size, shift in shifts.items()
    )
    return expr(f"inline(array({cell_structs}))")


def build_pyramid(samples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute per-cell statistics of the valid samples at each of `sizes` cells per degree.

    Samples are scanned once. Partial aggregates at the finest resolution roll up to coarser ones.
    """
    partial_aggs = (
        valid_samples(samples)
        .withColumns(cell_columns(max(sizes)))
        .groupBy(*CELL)
        .agg(
            count("*").alias("samples"),
            F.sum("elevation").alias("heights"),
            expr("sum(double(elevation * elevation))").alias("squares"),
            F.min("elevation").alias("lowest"),
            F.max("elevation").alias("highest"),
        )
    )
    agg_columns = ("samples", "heights", "squares", "lowest", "highest")
    # Use decimals to avoid catastrophic cancellation: the two products are large and nearly equal
    # on high, flat terrain.
    variance_numerator = (
        "sum(samples) * cast(sum(squares) AS decimal(24)) "
        "- sum(heights) * cast(sum(heights) AS decimal(19))"
    )
    return (
        partial_aggs.select(explode_coarser_cells(max(sizes), sizes), *agg_columns)
        .groupBy("cells_per_degree", *CELL)
        .agg(
            F.sum("samples").alias("samples"),
            expr("sum(heights) / sum(samples)").alias("elevation"),
            expr(
                "if(min(lowest) = max(highest), 0D, "
                f"sqrt(greatest(double({variance_numerator}), 0D)) / sum(samples))"
            ).alias("spread"),
            F.min("lowest").alias("min_elevation"),
            F.max("highest").alias("max_elevation"),
        )
    )


def cell_mean_elevation(
    spark: SparkSession, data_dir: str, *, box: BoundingBox = WORLD
) -> DataFrame:
    """Average the raw samples per square cell, including no-data sentinels."""
    return cell_means(
        read_table(spark, data_dir, "elevation_samples").filter(box.contains())
    )


def hex_cell_mean_elevation(
    spark: SparkSession,
    data_dir: str,
    *,
    box: BoundingBox = WORLD,
    side: float = HexGrid.side,
) -> DataFrame:
    """Average the samples per cell of a hexagonal grid, where all neighbours are equidistant."""
    samples = read_table(spark, data_dir, "elevation_samples").filter(box.contains())
    return cell_means(samples, HexGrid(side))


def terrain_grid(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned elevation grid, which excludes no-data and out-of-range samples.

    Set `spark.ebbroute.terrainGrid` to its path so downstream jobs read it instead of the samples.
    """
    path = f"{work_folder(spark, output_dir)}/terrain_grid.parquet"
    return overwrite_dataset(
        build_grid(read_table(spark, data_dir, "elevation_samples")), path
    )


def terrain_pyramid(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (1, 4, 16, 64),
    output_dir: str | None = None,
) -> DataFrame:
    """Write coarse overview grids of elevation and roughness, partitioned by resolution."""
    pyramid = build_pyramid(read_table(spark, data_dir, "elevation_samples"), sizes)
    path = f"{work_folder(spark, output_dir)}/terrain_pyramid.parquet"
    return overwrite_dataset(pyramid, path, folders=["cells_per_degree"])
