"""Detect and remove spikes (high outliers such as roofs) in the elevation samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import CELL, STANDARD_GRID, with_optimizer_barrier
from ebbroute.operators.raster import CORNER_OFFSETS, SIDE_OFFSETS, neighbourhoods
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.terrain.grid import read_valid_samples
from ebbroute.workspace import discard, fits_broadcast, stage, stage_table, work_folder

# A spike exceeds the neighbourhood median by more than both thresholds: one in metres and one in
# median absolute deviations (MAD).
MIN_SPIKE_METRES = 5
MIN_SPIKE_DEVIATIONS = 5


def _count(bins: Column) -> Column:
    return aggregate(bins, lit(0).cast("long"), lambda acc, bin: acc + bin["count"])


def _mean(bins: Column) -> Column:
    weighted_sum = aggregate(
        bins, lit(0.0), lambda acc, bin: acc + bin["value"] * bin["count"]
    )
    return try_divide(weighted_sum, _count(bins))


def _lower_median(bins: Column) -> Column:
    def merge_bin(state: Column, bin: Column) -> Column:
        next_state = struct(
            (state["left"] - bin["count"]).alias("left"), bin["value"].alias("value")
        )
        return when(state["left"] > 0, next_state).otherwise(state)

    initial_state = struct(
        (_count(bins) / 2).alias("left"), lit(None).cast("int").alias("value")
    )
    return aggregate(sort_array(bins), initial_state, merge_bin)["value"]


def find_spike_cells(samples: DataFrame) -> DataFrame:
    """Return cells with valid samples above their 3x3 neighbourhood's spike threshold, `ceiling`.

    Medians are computed from whole-metre histograms, which stay small even for very dense cells.
    """
    histograms = (
        STANDARD_GRID.assign(samples)
        .groupBy(*CELL, col("elevation").alias("value"))
        .count()
        .groupBy(*CELL)
        .agg(collect_list(struct("value", "count")).alias("own"))
    )
    cell_bins = col("own")
    neighbourhood_bins = col("around")
    median = col("median_elevation")
    deviations = transform(
        neighbourhood_bins,
        lambda bin: bin.withField("value", F.abs(bin.value - median)),
    )
    tolerance = greatest(
        lit(MIN_SPIKE_METRES), MIN_SPIKE_DEVIATIONS * _lower_median(deviations)
    )
    neighbourhood_histograms = array_compact(
        array(cell_bins, *SIDE_OFFSETS, *CORNER_OFFSETS)
    )
    cells = with_optimizer_barrier(
        neighbourhoods(histograms, "own", SIDE_OFFSETS | CORNER_OFFSETS)
        .filter(cell_bins.isNotNull())
        .select(*CELL, cell_bins, flatten(neighbourhood_histograms).alias("around"))
    )
    candidates = cells.filter(
        array_max("own.value") - array_min("around.value") > MIN_SPIKE_METRES
    )
    with_median = with_optimizer_barrier(
        candidates.withColumn("median_elevation", _lower_median(neighbourhood_bins))
    )
    with_threshold = with_optimizer_barrier(
        with_median.withColumn("ceiling", median + tolerance).drop("around")
    )
    inlier_bins = F.filter(cell_bins, lambda bin: bin["value"] <= col("ceiling"))
    return with_threshold.filter(array_max("own.value") > col("ceiling")).select(
        *CELL,
        _count(cell_bins).alias("samples"),
        (_count(cell_bins) - _count(inlier_bins)).alias("spikes"),
        median,
        _mean(cell_bins).alias("old_elevation"),
        _mean(inlier_bins).alias("new_elevation"),
        "ceiling",
    )


def elevation_spike_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove spikes and return the affected cells, flagging those reclassified as flooded.

    Writes `clean_samples.parquet`, which the evacuation job takes as its elevation input, and the
    spikes to `quarantine.parquet`. Detection is single-pass, so all medians include the spikes.
    """
    samples = read_valid_samples(spark, data_dir)
    base_dir = work_folder(spark, output_dir)
    spike_cells = stage(find_spike_cells(samples))
    thresholds = spike_cells.select(*CELL, "ceiling")
    flagged = stage_table(
        STANDARD_GRID.assign(samples)
        .join(
            broadcast(thresholds) if fits_broadcast(thresholds) else thresholds,
            CELL,
            "left",
        )
        .selectExpr(*samples.columns, "(elevation > ceiling) IS TRUE AS spike")
    )
    overwrite_dataset(
        flagged.filter("NOT spike").drop("spike"), f"{base_dir}/clean_samples.parquet"
    )
    overwrite_dataset(
        flagged.filter("spike").drop("spike"), f"{base_dir}/quarantine.parquet"
    )
    discard(flagged)
    newly_flooded = (col("old_elevation") > sea_level) & (
        col("new_elevation") <= sea_level
    )
    return spike_cells.drop("ceiling").withColumn(
        "newly_flooded", newly_flooded.eqNullSafe(True)
    )
