"""Elevation data profiling: quantiles, cell coverage and load-balanced bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    shiftright,
    xxhash64,
)

from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import (
    CELL,
    CELLS_PER_DEGREE,
    SQUARE,
    cell_columns,
    square_columns,
)
from ebbroute.terrain.grid import read_valid_samples
from ebbroute.workspace import stage

# A box at level n has a side of 2 ** n standard cells.
_DEGREE_LEVEL = CELLS_PER_DEGREE.bit_length() - 1
_TOP_LEVEL = _DEGREE_LEVEL + 6


def approx_elevation_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute elevation quantiles per one-degree square, used to choose a run's sea level.

    Valid elevations are whole metres, so a histogram of under ten thousand bins per square
    replaces a quantile sketch: it is mergeable across tasks, bounded in size and exact.
    """
    histogram = (
        read_valid_samples(spark, data_dir)
        .withColumns(square_columns())
        .groupBy(*SQUARE, "elevation")
        .agg(count("*").alias("rows"))
    )
    square_window = Window.partitionBy(*SQUARE)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("rows").over(square_window.orderBy("elevation")),
            "samples": F.sum("rows").over(square_window),
        }
    )
    quantiles = [
        expr(
            f"min(if(100 * up_to >= {percent} * samples, elevation, NULL)) AS p{percent}"
        )
        for percent in percents
    ]
    return cumulative_counts.groupBy(*SQUARE, "samples").agg(*quantiles)


def approx_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cell and position counts per one-degree square to detect sparse coverage.

    Only HyperLogLog sketches are shuffled, never positions. Their standard error is below 1%.
    """

    def approx_distinct(*columns: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(*columns), 14)
        # Union the sketch with itself: only a merged sketch's estimate is independent of row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    samples = read_valid_samples(spark, data_dir).withColumns(
        square_columns() | cell_columns()
    )
    return samples.groupBy(*SQUARE).agg(
        count("*").alias("samples"),
        approx_distinct(*CELL).alias("cells"),
        approx_distinct("lat", "lon").alias("positions"),
    )


def _roll_up_box_counts(
    boxes: DataFrame, source_level: int, target_levels: range
) -> DataFrame:
    """Roll up the `samples` counts of boxes at `source_level` to each of `target_levels`."""
    ancestor_structs = ", ".join(
        f"struct({level} AS level, shiftright(cell_row, {level - source_level}) AS cell_row, "
        f"shiftright(cell_col, {level - source_level}) AS cell_col)"
        for level in target_levels
    )
    exploded = boxes.selectExpr(f"inline(array({ancestor_structs}))", "samples")
    return exploded.groupBy("level", *CELL).agg(F.sum("samples").alias("samples"))


def balanced_run_boxes(
    spark: SparkSession, data_dir: str, *, shares: int = 50
) -> DataFrame:
    """Partition the world into quadtree squares that each hold at most 1/`shares` of the samples.

    Squares start at 64 degrees and are split while they exceed the limit. A single cell that still
    exceeds it is flagged `oversized`. This balances the load of regional runs on skewed data.

    A square is a leaf when it is within the limit and its parent is not, so no loop is needed.
    """
    samples = read_valid_samples(spark, data_dir).withColumns(cell_columns())
    cell_counts = stage(samples.groupBy(*CELL).agg(count("*").alias("samples")))
    square_counts = stage(
        _roll_up_box_counts(cell_counts, 0, range(_DEGREE_LEVEL, _DEGREE_LEVEL + 1))
    )
    max_samples = square_counts.agg(total("samples")).first()[0] // shares

    # Fewer than `shares` one-degree squares can be over the limit. Only those are split further.
    dense_squares = (
        square_counts.filter(col("samples") > max_samples).select(*CELL).toDF(*SQUARE)
    )
    square_keys = {
        square: shiftright(axis, _DEGREE_LEVEL) for square, axis in zip(SQUARE, CELL)
    }
    dense_square_cells = cell_counts.withColumns(square_keys).join(
        broadcast(dense_squares), SQUARE, "left_semi"
    )
    boxes = _roll_up_box_counts(
        dense_square_cells, 0, range(_DEGREE_LEVEL)
    ).unionByName(
        _roll_up_box_counts(
            square_counts, _DEGREE_LEVEL, range(_DEGREE_LEVEL, _TOP_LEVEL + 1)
        )
    )

    parent_window = Window.partitionBy("level", *(shiftright(axis, 1) for axis in CELL))
    side = F.pow(lit(2), "level") / CELLS_PER_DEGREE
    flagged = boxes.withColumns(
        {
            "oversized": col("samples") > max_samples,
            "parent_split": F.sum("samples").over(parent_window) > max_samples,
            "lat_min": col("cell_row") * side,
            "lon_min": col("cell_col") * side,
            "side": side,
        }
    )
    leaves = flagged.filter(
        f"(parent_split OR level = {_TOP_LEVEL}) AND (level = 0 OR NOT oversized)"
    )
    return leaves.select("lat_min", "lon_min", "side", "samples", "oversized")
