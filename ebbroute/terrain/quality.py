"""Data quality checks for elevation tiles and for places with conflicting or missing samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import CELL, STANDARD_GRID
from ebbroute.functions.geometry import POSITION
from ebbroute.maps.places import read_places, read_register
from ebbroute.operators.lookup import join_summary, look_up
from ebbroute.operators.within import (
    BUCKET_KEY,
    assign_bucket,
    replicate_to_nearby_buckets,
    join_within_radius,
)
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import is_valid, read_valid_samples
from ebbroute.workspace import fits_broadcast, stage, work_folder


def audit_tiles(samples: DataFrame) -> DataFrame:
    """Report each tile's size and share, null, invalid and duplicate rows, and elevation conflicts.

    Rows are pre-aggregated by reading and by position, which spreads a skewed tile across tasks.
    """
    is_valid_row = is_valid().eqNullSafe(True)
    valid_elevation = when(is_valid_row, col("elevation"))
    readings = samples.groupBy("tile_id", "lat", "lon", "elevation").agg(
        count("*").alias("rows")
    )
    position_stats = readings.groupBy("tile_id", "lat", "lon").agg(
        F.sum("rows").alias("rows"),
        count("*").alias("readings"),
        total("rows", isnull("elevation")).alias("null_rows"),
        total("rows", is_valid_row).alias("valid_rows"),
        F.min(valid_elevation).alias("lowest"),
        F.max(valid_elevation).alias("highest"),
    )
    return position_stats.groupBy("tile_id").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") / samples.count()).alias("row_share"),
        F.sum("null_rows").alias("null_rows"),
        expr("sum(rows - null_rows - valid_rows)").alias("invalid_rows"),
        expr("sum(rows - readings)").alias("repeated_rows"),
        expr("count_if(lowest < highest)").alias("conflicting_positions"),
        F.min("lowest").alias("min_elevation"),
        F.max("highest").alias("max_elevation"),
    )


def elevation_tile_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Audit the elevation samples per tile and quarantine invalid rows with a rejection reason."""
    samples = read_table(spark, data_dir, "elevation_samples")
    reason = when(isnull("elevation"), "null_elevation").otherwise("out_of_range")
    rejected = samples.filter(~is_valid().eqNullSafe(True)).withColumn("reason", reason)
    overwrite_dataset(
        rejected, f"{work_folder(spark, output_dir)}/quarantined_samples.parquet"
    )
    return audit_tiles(samples)


def borderline_places(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Return places whose cell has both dry and flooded samples, as candidates for a resurvey.

    Plans use the cell mean, which a single outlier such as a roof can raise above sea level. A
    place is `outvoted` if most of its samples are on the opposite side of sea level from the mean.
    """

    def aggregate_by_cell(samples: DataFrame) -> DataFrame:
        return samples.groupBy(*CELL).agg(
            avg("elevation").alias("elevation"),
            count("*").alias("samples"),
            count_if(col("elevation") <= sea_level).alias("flooded_samples"),
        )

    places = STANDARD_GRID.assign(read_places(spark, data_dir))
    samples = STANDARD_GRID.assign(read_valid_samples(spark, data_dir))
    flooded_count = col("flooded_samples")
    dry_count = expr("samples - flooded_samples")
    majority_disagrees = when(
        col("elevation") > sea_level, flooded_count > dry_count
    ).otherwise(dry_count > flooded_count)
    return (
        look_up(
            places.select("id", "name", "population", *CELL),
            samples,
            CELL,
            aggregate_by_cell,
        )
        .filter((flooded_count > 0) & (dry_count > 0))
        .withColumn("outvoted", majority_disagrees)
        .drop(*CELL)
    )


def interpolate_elevation(
    points: DataFrame, samples: DataFrame, reach: float
) -> DataFrame:
    """Estimate the elevation for each point `id` by inverse distance weighting (IDW).

    Samples within the radius `reach` are weighted by 1 / distance**2, so none may lie exactly on
    a point. Both sides are reduced to one row per position before the join.
    """
    points = stage(points.select("id", "lat", "lon"))
    buckets = replicate_to_nearby_buckets(points, reach).select(*BUCKET_KEY)
    if fits_broadcast(buckets):
        samples = assign_bucket(samples, reach).join(
            broadcast(buckets), BUCKET_KEY, "left_semi"
        )
    position_stats = samples.groupBy("lat", "lon").agg(
        count("*").alias("rows"), F.sum("elevation").alias("heights")
    )
    estimates = (
        join_within_radius(
            points.select(*POSITION).distinct(), stage(position_stats), reach
        )
        .groupBy(*POSITION)
        .agg(
            F.sum("rows").alias("samples"),
            expr(
                "sum(heights / pow(distance, 2)) / sum(rows / pow(distance, 2)) AS elevation"
            ),
            F.min("distance").alias("nearest_sample"),
        )
    )
    return (
        join_summary(points, estimates, POSITION).drop(*POSITION).fillna(0, ["samples"])
    )


def missing_elevation_fill(
    spark: SparkSession, data_dir: str, *, reach: float = 1 / 128
) -> DataFrame:
    """Impute an elevation for places whose cell has none, so that plans can include them."""
    missing_df = read_register(spark, data_dir).filter("elevation IS NULL")
    return interpolate_elevation(missing_df, read_valid_samples(spark, data_dir), reach)
