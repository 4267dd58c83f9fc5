"""Downsample the elevation data to a weighted, stratified sample that covers every cell."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from ebbroute.functions.cells import CELL, STANDARD_GRID
from ebbroute.operators.ordered import top_n_per_group
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.terrain.grid import read_valid_samples
from ebbroute.workspace import stage_table, work_folder

READING_COLUMNS = ["lat", "lon", "elevation"]


def thin_samples(samples: DataFrame, per_cell: int, seed: int = 0) -> DataFrame:
    """Sample up to `per_cell` rows per cell without replacement and add a sampling `weight`.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected.
    Duplicate rows are grouped and their keys generated as order statistics: with c copies left,
    the gap to the next key is exponential with rate c. Keys derive from a hash of the row's
    values, so the sample is deterministic regardless of input order, partitioning or task retries.
    """
    readings = samples.groupBy(*READING_COLUMNS).agg(count("*").alias("copies"))
    readings = stage_table(STANDARD_GRID.assign(readings))
    gap_exprs = (
        f"-ln((shiftrightunsigned(xxhash64(lat, lon, elevation, {copy_index}, {seed}), 12) + 0.5D) "
        f"/ {2**52}) / greatest(copies - {copy_index}, 1)"
        for copy_index in range(per_cell)
    )
    keys_sql = ", ".join(accumulate(gap_exprs, lambda acc, gap: f"{acc} + {gap}"))
    sort_key = expr(
        f"explode(slice(array({keys_sql}), 1, int(least(copies, {per_cell})))) AS time"
    )
    candidates = readings.select(*CELL, *READING_COLUMNS, sort_key)
    sampled = top_n_per_group(candidates, CELL, ["time", *READING_COLUMNS], per_cell)
    weight = expr(f"sum(copies) / least(sum(copies), {per_cell}) AS weight")
    return sampled.join(readings.groupBy(*CELL).agg(weight), CELL).drop("time")


def elevation_thinning(
    spark: SparkSession,
    data_dir: str,
    *,
    per_cell: int = 3,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a stratified sample of the valid elevation data as a small input for trial runs."""
    sampled = thin_samples(read_valid_samples(spark, data_dir), per_cell, seed)
    return overwrite_dataset(
        sampled, f"{work_folder(spark, output_dir)}/thinned_samples.parquet"
    )
