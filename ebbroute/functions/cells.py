"""Spatial grids that assign positions to cells."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, when

from ebbroute.functions.geometry import has_valid_position

CELLS_PER_DEGREE = 256
CELL = ["cell_row", "cell_col"]
SQUARE = ["square_lat", "square_lon"]


class Grid(Protocol):
    """A global spatial grid whose cells are identified by the `key` columns."""

    key: ClassVar[list[str]]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the `key` columns to a DataFrame with `lat` and `lon` columns."""


def cell_columns(
    cells_per_degree: int | Column = CELLS_PER_DEGREE,
) -> dict[str, Column]:
    """Return `withColumns` expressions for the square cell containing a position."""
    return {
        "cell_row": floor(col("lat") * cells_per_degree),
        "cell_col": floor(col("lon") * cells_per_degree),
    }


def cell_centre() -> dict[str, Column]:
    """Return `withColumns` expressions for the centre of a standard grid cell."""
    return {
        "lat": (col("cell_row") + 0.5) / CELLS_PER_DEGREE,
        "lon": (col("cell_col") + 0.5) / CELLS_PER_DEGREE,
    }


def square_columns() -> dict[str, Column]:
    """Return `withColumns` expressions for the one-degree square containing a position."""
    return {
        "square_lat": floor("lat").cast("int"),
        "square_lon": floor("lon").cast("int"),
    }


def snap_to_hexagon(points: DataFrame, q: str, r: str) -> DataFrame:
    """Round fractional axial coordinates (axes 60 degrees apart) to the nearest hexagon.

    Uses cube coordinates, which sum to zero. All three are rounded, then the one with the largest
    rounding error is recomputed from the other two.
    """
    coords = {"q": q, "r": r, "t": f"(-{q} - {r})"}
    rounded = {
        f"_{axis}": expr(f"floor({value} + 0.5D)") for axis, value in coords.items()
    }
    q_error, r_error, t_error = (
        f"abs(_{axis} - {value})" for axis, value in coords.items()
    )
    q_has_max_error = f"({q_error} > {r_error} AND {q_error} > {t_error})"
    snapped = {
        q: expr(f"if({q_has_max_error}, -_r - _t, _q)"),
        r: expr(f"if(NOT {q_has_max_error} AND {r_error} > {t_error}, -_q - _t, _r)"),
    }
    return points.withColumns(rounded).withColumns(snapped).drop(*rounded)


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that stops Spark inlining their columns downstream.

    Otherwise, predicate pushdown inlines the projections a filter depends on, and the expression
    grows exponentially over a long chain. Whole-stage codegen also emits a single method for the
    entire chain, which can be too large for the JVM to compile.
    """
    return df.selectExpr("inline(array(struct(*)))")


@dataclass(frozen=True)
class SquareGrid:
    """Square grid on the longitude-latitude plane."""

    cells_per_degree: int = CELLS_PER_DEGREE
    key: ClassVar[list[str]] = CELL

    def assign(self, points: DataFrame) -> DataFrame:
        return points.withColumns(cell_columns(self.cells_per_degree))


@dataclass(frozen=True)
class HexGrid:
    """Hexagonal grid on the longitude-latitude plane, with edge length `side` in degrees."""

    side: float = 0.0025
    key: ClassVar[list[str]] = ["hex_q", "hex_r"]

    def assign(self, points: DataFrame) -> DataFrame:
        lat = when(has_valid_position(), col("lat"))
        lon = col("lon")
        axial_coords = {
            "hex_q": (lon / math.sqrt(3) - lat / 3) / self.side,
            "hex_r": (2 * lat / 3) / self.side,
        }
        return with_optimizer_barrier(
            snap_to_hexagon(points.withColumns(axial_coords), *self.key)
        )


STANDARD_GRID = SquareGrid()
