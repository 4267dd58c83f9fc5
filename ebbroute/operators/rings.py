"""Boundary tracing for regions of cells, without loading a whole region into one task.

A corner takes the row and column of the cell to its north-east. Headings count anticlockwise quarter
turns from east, and quadrant n is the cell to the left of an edge leaving a corner at heading n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    getbit,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from ebbroute.functions.cells import CELL
from ebbroute.operators.raster import cell_to_node
from ebbroute.workspace import discard, stage_table


def _find_turns(cells: DataFrame) -> DataFrame:
    """Find the corners where a boundary turns, with the `ahead` and `back` headings from each."""

    def in_region(quarter_turns: int) -> Column:
        return getbit("quadrants", (col("ahead") + quarter_turns) % 4) == 1

    corners = (
        cells.withColumn("quadrant", explode(lit([0, 1, 2, 3])))
        .groupBy(
            "region",
            expr("cell_row + int(quadrant >= 2) AS cell_row"),
            expr("cell_col + int(quadrant IN (1, 2)) AS cell_col"),
        )
        .agg(expr("bit_or(1 << quadrant) AS quadrants"))
    )
    return (
        corners.withColumn("ahead", explode(lit([0, 1, 2, 3])))
        .filter(in_region(0) & ~in_region(3) & (in_region(2) | ~in_region(1)))
        .withColumn("back", (col("ahead") + when(in_region(2), 3).otherwise(1)) % 4)
        .withColumn("turn", 4 * cell_to_node() + col("ahead"))
    )


def _with_next_turn(turns: DataFrame) -> DataFrame:
    """Add each turn's successor. An edge's endpoints are adjacent when sorted along its grid line."""
    grid_line = "if(arm % 2 = 0, cell_row, cell_col)"
    position = "if(arm % 2 = 0, cell_col, cell_row)"
    window = Window.partitionBy(col("arm") % 2, expr(grid_line)).orderBy(
        expr(position), desc("arm")
    )
    endpoint = struct("turn", "cell_row")
    other_endpoint = when(col("arm") < 2, lead(endpoint).over(window)).otherwise(
        lag(endpoint).over(window)
    )
    return (
        turns.withColumn("arm", explode(array("ahead", "back")))
        .withColumn("next", other_endpoint)
        .filter("arm = ahead")
        .select("region", *CELL, "turn", "next")
    )


def _rank_ring_turns(turns: DataFrame) -> DataFrame:
    """Label each `turn` with its `ring` (the ring's lowest turn id) and the `steps` forward to it.

    Uses pointer jumping, tracking the minimum turn id on each path until no minimum changes.
    """
    paths = turns.selectExpr("turn", "next.turn AS to", "turn AS ring", "0L AS steps")
    path_length, changed = 1, True
    while changed:
        doubled_paths = paths.join(
            paths.selectExpr("turn AS to", "struct(*) AS onward"), "to"
        ).selectExpr(
            "turn",
            "onward.to AS to",
            "least(ring, onward.ring) AS ring",
            f"if(onward.ring < ring, {path_length} + onward.steps, steps) AS steps",
        )
        previous_paths = paths
        paths = stage_table(doubled_paths)
        discard(previous_paths)
        path_length, changed = (
            2 * path_length,
            not paths.filter(col("steps") >= path_length).isEmpty(),
        )
    return paths


def region_rings(cells: DataFrame) -> DataFrame:
    """Return the exterior ring and holes of each 4-connected `region` of cells.

    A ring lists its `corners` with the region on the left, starting and ending at the lowest, and
    never touches itself. Its `area` is measured in cells and is negative for a hole.
    """
    turns = stage_table(_with_next_turn(_find_turns(cells)))
    sortable_corner = expr(
        "struct(steps > 0, -steps, struct(cell_row, cell_col) AS corner)"
    )
    return (
        turns.join(_rank_ring_turns(turns), "turn")
        .groupBy("region", "ring")
        .agg(
            sort_array(collect_list(sortable_corner))["corner"].alias("corners"),
            expr("sum(cell_col * (next.cell_row - cell_row)) AS area"),
        )
        .selectExpr("region", "array_append(corners, corners[0]) AS corners", "area")
    )
