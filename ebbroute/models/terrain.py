"""Estimate the elevation of a missing cell from its eight neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ebbroute.functions.cells import CELL
from ebbroute.models.regression import fit_ridge, prediction
from ebbroute.operators.raster import CORNER_OFFSETS, SIDE_OFFSETS, neighbourhoods
from ebbroute.terrain.grid import stage_grid
from ebbroute.workspace import stage

NEIGHBOUR_OFFSETS = SIDE_OFFSETS | CORNER_OFFSETS
MIN_NEIGHBOURS = 4


def _count_non_null_sql(columns: list[str]) -> str:
    return " + ".join(f"int({column} IS NOT NULL)" for column in columns)


def _mean_sql(columns: list[str]) -> str:
    sum_sql = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    return f"try_divide({sum_sql}, {_count_non_null_sql(columns)})"


def build_cell_features(known_cells: DataFrame) -> DataFrame:
    """Compute `baseline` (the neighbour mean) and `features` for cells with enough known neighbours.

    The plain mean is biased when one side of a slope is missing, and it smooths out peaks and
    valleys. The midpoints of opposite neighbours correct the bias, and the contrast between side
    and diagonal neighbours the smoothing. Each feature is one such estimate minus the baseline.
    """
    name_by_offset = {offset: name for name, offset in NEIGHBOUR_OFFSETS.items()}
    midpoints = {
        f"_across_{name}": expr(
            f"({name} + {name_by_offset[-row_offset, -col_offset]}) / 2"
        )
        for name, (row_offset, col_offset) in NEIGHBOUR_OFFSETS.items()
        if (row_offset, col_offset) > (0, 0)
    }
    midpoint_columns = list(midpoints)
    midpoint_mean = f"coalesce({_mean_sql(midpoint_columns)}, baseline)"
    estimates = [
        "_level",
        *(f"coalesce({name}, _level)" for name in midpoint_columns),
        *(
            f"coalesce({_mean_sql(list(offsets))}, baseline)"
            for offsets in (SIDE_OFFSETS, CORNER_OFFSETS)
        ),
    ]
    features = ", ".join(f"{estimate} - baseline" for estimate in estimates)
    return (
        neighbourhoods(known_cells, "elevation", NEIGHBOUR_OFFSETS)
        .filter(f"{_count_non_null_sql(list(NEIGHBOUR_OFFSETS))} >= {MIN_NEIGHBOURS}")
        .withColumns(midpoints | {"baseline": expr(_mean_sql(list(NEIGHBOUR_OFFSETS)))})
        .withColumn("_level", expr(midpoint_mean))
        .selectExpr(*CELL, "elevation", "baseline", f"array({features}) AS features")
    )


def estimate_missing_cells(known_cells: DataFrame) -> DataFrame:
    """Train on `known_cells` and return an elevation `estimate` for the gaps between them."""
    cells = stage(build_cell_features(known_cells))
    train_df = cells.filter("elevation IS NOT NULL").selectExpr(
        "features", "elevation - baseline AS label"
    )
    estimate = col("baseline") + prediction(fit_ridge(train_df, 0.01))
    return cells.filter("elevation IS NULL").select(*CELL, estimate.alias("estimate"))


def terrain_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the elevation grid from the surrounding terrain.

    One cell in ten is held out from training and estimated like a 'gap'. These 'test' rows keep
    their true elevation for evaluation.
    """
    grid = stage_grid(spark, data_dir)
    is_holdout = expr("(cell_row + 3 * cell_col) % 10 = 0")
    estimates = estimate_missing_cells(grid.filter(~is_holdout))
    return estimates.join(grid.filter(is_holdout), CELL, "left").selectExpr(
        *CELL, "if(elevation IS NULL, 'gap', 'test') AS kind", "elevation", "estimate"
    )
