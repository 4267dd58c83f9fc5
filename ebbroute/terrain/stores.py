"""Elevation sample storage: regional extracts, a partitioned store and incremental upserts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import CELL, SQUARE, STANDARD_GRID, square_columns
from ebbroute.functions.geometry import (
    LOWLANDS,
    POSITION,
    BoundingBox,
    has_valid_position,
)
from ebbroute.operators.lookup import prefilter_by_keys
from ebbroute.operators.ordered import get_latest_rows
from ebbroute.sources.datasets import overwrite_dataset, overwrite_partitions
from ebbroute.sources.inputs import (
    ELEVATION_SAMPLES_SCHEMA,
    read_heights,
    read_table,
    table_path,
)
from ebbroute.sources.keyed_table import SHARD_BY_CELL, SHARD_BY_POSITION, KeyedTable
from ebbroute.terrain.grid import GRID_SCHEMA, build_grid, valid_samples
from ebbroute.workspace import limit_partition_size, discard, stage_table, work_folder


def elevation_box_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    box: BoundingBox = LOWLANDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the samples in `box` from the global dataset and write them unchanged for reuse."""
    samples = read_heights(spark, table_path(data_dir, "elevation_samples"), box)
    return overwrite_dataset(
        samples, f"{work_folder(spark, output_dir)}/regional_samples.parquet"
    )


def write_squares(samples: DataFrame, path: str) -> None:
    """Write samples partitioned by one-degree square, overwriting only the affected partitions."""
    df = samples.filter(has_valid_position()).withColumns(square_columns())
    # Rebalance to split skewed partitions across files, and sort so box reads can skip most data.
    sorted_df = df.hint("rebalance", *SQUARE).sortWithinPartitions(*SQUARE, "lat")
    overwrite_partitions(sorted_df, path, SQUARE)


def read_squares(
    spark: SparkSession, path: str, box: BoundingBox | None = None
) -> DataFrame:
    """Read the stored samples, optionally filtered to `box` with partition pruning."""
    df = spark.read.schema(
        f"{ELEVATION_SAMPLES_SCHEMA}, square_lat int, square_lon int"
    ).parquet(path)
    if box is None:
        return df
    south, north, west, east = (float(math.floor(bound)) for bound in box)
    overlaps = col("square_lat").between(south, north) & col("square_lon").between(
        west, east
    )
    return df.filter(overlaps & box.contains())


def elevation_regional_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the samples partitioned by one-degree square, so regional runs can prune partitions.

    Returns the store's index: row count, tile count and extent per square.
    """
    path = f"{work_folder(spark, output_dir)}/samples_by_square.parquet"
    write_squares(read_table(spark, data_dir, "elevation_samples"), path)
    extent = [
        f"{agg}({axis}) AS {agg}_{axis}" for axis in POSITION for agg in ("min", "max")
    ]
    counts = (count("*").alias("row_count"), count_distinct("tile_id").alias("tiles"))
    return read_squares(spark, path).groupBy(*SQUARE).agg(*counts, *map(expr, extent))


class TerrainStore:
    """Keyed tables of valid samples and their cleaned grid, updated by upserting new readings."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{ELEVATION_SAMPLES_SCHEMA}, surveyed_at timestamp, update_id bigint"
        self.samples = KeyedTable(
            spark, f"{base_dir}/samples", schema, POSITION, SHARD_BY_POSITION
        )
        self.grid = KeyedTable(
            spark, f"{base_dir}/grid", GRID_SCHEMA, CELL, SHARD_BY_CELL
        )

    def create_if_missing(self, samples: DataFrame) -> None:
        """Create both tables from the raw samples if they do not already exist."""
        null_metadata = ("timestamp(NULL) AS surveyed_at", "bigint(NULL) AS update_id")
        self.samples.create_if_missing(
            valid_samples(samples).selectExpr("*", *null_metadata)
        )
        self.grid.create_if_missing(build_grid(samples))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert the latest valid reading per position and recompute the affected grid cells.

        A reading replaces all samples at its position, but only a newer reading can overwrite a
        stored one, so late and duplicate updates are safe. Only squares with an update are read.
        Returns the affected cells with their new grid columns and `updated_positions` count.
        """
        version_cols = ["surveyed_at", "update_id"]
        latest_updates = stage_table(
            STANDARD_GRID.assign(
                get_latest_rows(valid_samples(updates), POSITION, version_cols)
            )
        )
        affected_cells = stage_table(
            latest_updates.groupBy(*CELL).agg(count("*").alias("updated_positions"))
        )
        shard_samples = STANDARD_GRID.assign(self.samples.read(near=latest_updates))
        # A join on the cell key would sort all samples of a skewed cell in one task.
        existing = stage_table(prefilter_by_keys(shard_samples, affected_cells, CELL))
        resurveyed = existing.filter("update_id IS NOT NULL")
        existing_versions = resurveyed.select(
            *POSITION, struct(*version_cols).alias("old")
        )
        joined = latest_updates.join(existing_versions, POSITION, "left")
        upserts = stage_table(
            joined.filter("old IS NULL OR (surveyed_at, update_id) > old")
        )
        self.samples.upsert(upserts)

        false_positives = prefilter_by_keys(existing, upserts, POSITION).join(
            upserts, POSITION, "left_anti"
        )
        unchanged = prefilter_by_keys(
            existing, upserts, POSITION, invert=True
        ).unionByName(false_positives)
        merged_samples = unchanged.unionByName(upserts[existing.columns])
        refreshed = stage_table(affected_cells.join(build_grid(merged_samples), CELL))
        self.grid.upsert(refreshed)
        discard(latest_updates, affected_cells, existing, upserts)
        return refreshed


def terrain_resurvey_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge elevation updates into the terrain store and return the affected cells.

    `crossed` flags cells that the updates moved across sea level in either direction. The merge
    is idempotent: reapplying the same updates returns the same report.
    """
    store = TerrainStore(spark, f"{work_folder(spark, output_dir)}/terrain")
    samples = read_table(spark, data_dir, "elevation_samples")
    updates = read_table(spark, data_dir, "elevation_updates")
    with limit_partition_size(spark, samples.count() + updates.count()):
        store.create_if_missing(samples)
        base_commit = store.grid.commit_before(updates)
        refreshed = store.apply(updates)
        old_grid = prefilter_by_keys(
            store.grid.read(as_of=base_commit, near=refreshed), refreshed, CELL
        )
        old_grid = old_grid.selectExpr(*CELL, "elevation AS old_elevation")
        affected_cells = stage_table(refreshed.join(old_grid, CELL, "left"))
    discard(refreshed)
    crossed = (col("old_elevation") <= sea_level) != (col("elevation") <= sea_level)
    return affected_cells.select(
        *CELL,
        "updated_positions",
        "old_elevation",
        "samples",
        col("elevation").alias("new_elevation"),
        crossed.eqNullSafe(True).alias("crossed"),
    )
