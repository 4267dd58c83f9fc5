"""Neighbourhoods, connected regions and spill levels on the standard cell grid.

Cells are shuffled once into square tiles with a one-cell halo. The number of cells per tile is
bounded, so skewed data cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lag, shiftright
from pyspark.sql.types import NumericType

from ebbroute.functions.cells import CELL, cell_centre
from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.kernels.graphs import (
    contract_lowest_edges,
    lattice_edges,
    label_components,
    renumber,
)
from ebbroute.operators.graphs import with_component
from ebbroute.workspace import block_rows, stage

Offsets = Mapping[str, tuple[int, int]]

SIDE_OFFSETS = {"north": (1, 0), "south": (-1, 0), "east": (0, 1), "west": (0, -1)}
CORNER_OFFSETS = {
    "north_east": (1, 1),
    "south_west": (-1, -1),
    "north_west": (1, -1),
    "south_east": (-1, 1),
}

TILE_BITS = 7
_TILE_KEY = ["_tile_row", "_tile_col"]

# A node id packs a cell's row and column, both offset to be positive, into this many bits each.
_AXIS_BITS = 17
_STRIDE = 1 << _AXIS_BITS
_ORIGIN = 1 << (_AXIS_BITS - 1)
_MERGED_BITS = 3
_SOURCE_NODE = -1


def cell_to_node() -> Column:
    """Encode a cell as a unique node id in row-major order."""
    return expr(f"(cell_row + {_ORIGIN}) * {_STRIDE} + cell_col + {_ORIGIN}")


def node_to_cell(node_col: str) -> tuple[Column, Column]:
    """Decode a node id into its cell row and column."""
    return expr(f"{node_col} div {_STRIDE} - {_ORIGIN}"), expr(
        f"{node_col} % {_STRIDE} - {_ORIGIN}"
    )


def _assign_tiles_with_halo(
    cells: DataFrame, tile_bits: int, both_sides: bool = False
) -> DataFrame:
    """Assign cells to tiles, copying border cells to the previous tile (or next, with `both_sides`)."""
    for name, axis in zip(_TILE_KEY, CELL):
        tile_range = f"sequence(({axis} - 1) >> {tile_bits}, ({axis} + {int(both_sides)}) >> {tile_bits})"
        cells = cells.withColumn(name, explode(expr(tile_range)))
    return cells


def _in_own_tile(tile_bits: int) -> str:
    return f"(cell_row >> {tile_bits}) = _tile_row AND (cell_col >> {tile_bits}) = _tile_col"


def _replicate_to_neighbours(
    tiled: DataFrame, slots: Offsets, tile_bits: int
) -> DataFrame:
    """Replicate each row to its neighbours within the tile, with the offset's index as `_slot`."""
    neighbour_structs = ", ".join(
        f"struct(cell_row - ({d_row}) AS cell_row, cell_col - ({d_col}) AS cell_col, {slot} AS _slot)"
        for slot, (d_row, d_col) in enumerate(slots.values())
    )
    replicated = tiled.selectExpr(
        *tiled.drop(*CELL).columns, f"inline(array({neighbour_structs}))"
    )
    return replicated.filter(_in_own_tile(tile_bits))


def _pivot_slots(replicated: DataFrame, value_col: str, slots: Offsets) -> DataFrame:
    """Pivot replicated rows to one row per cell, with one column of `value_col` per slot."""
    agg_exprs = [
        f"max(if(_slot = {slot}, {value_col}, NULL)) AS {name}"
        for slot, name in enumerate(slots)
    ]
    return (
        replicated.groupBy(*_TILE_KEY, *CELL)
        .agg(*map(expr, agg_exprs))
        .drop(*_TILE_KEY)
    )


def neighbourhoods(
    cells: DataFrame, value_col: str, offsets: Offsets, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return each cell's `value_col`, plus one column per named offset with that neighbour's value.

    A missing cell adjacent to an existing one also gets a row. Missing values are null.

    Numeric values are replicated to adjacent cells and aggregated incrementally. Replicated arrays
    or strings would all be buffered in a sort, so they are read through window frames instead.
    They are replicated only to missing cells, which is skipped if the caller filters those out.
    """
    slots = {value_col: (0, 0), **offsets}
    tiled = _assign_tiles_with_halo(
        cells.select(*CELL, value_col), tile_bits, both_sides=True
    ).repartition(*_TILE_KEY)
    if isinstance(cells.schema[value_col].dataType, NumericType):
        return _pivot_slots(
            _replicate_to_neighbours(tiled, slots, tile_bits), value_col, slots
        )

    tiled = tiled.withColumn("_node", cell_to_node())
    window = Window.partitionBy(*_TILE_KEY).orderBy("_node")
    node_deltas = {
        name: d_row * _STRIDE + d_col for name, (d_row, d_col) in slots.items()
    }
    slot_values = {
        name: F.max(value_col).over(window.rangeBetween(delta, delta))
        for name, delta in node_deltas.items()
    }
    present = (
        tiled.withColumns({**slot_values, "_previous": lag("_node").over(window)})
        .filter(f"_node IS DISTINCT FROM _previous AND {_in_own_tile(tile_bits)}")
        .select(*CELL, *slots)
    )
    missing_flags = [
        count("*").over(window.rangeBetween(-delta, -delta)) == 0
        for delta in node_deltas.values()
    ]
    replicated = _replicate_to_neighbours(
        tiled.withColumn("_vacant", array(*missing_flags)), slots, tile_bits
    )
    missing = _pivot_slots(replicated.filter("_vacant[_slot]"), value_col, slots).drop(
        value_col
    )
    return present.unionByName(missing, allowMissingColumns=True)


def with_regions(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Add `region`, the lowest node id in each cell's 4-connected component."""

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        ids = tile["node"].to_numpy()
        roots = label_components(len(ids), *lattice_edges(ids, (1, _STRIDE)))
        return tile.append_column("piece", pa.array(ids[roots]))

    tiled = _assign_tiles_with_halo(cells.withColumn("node", cell_to_node()), tile_bits)
    schema = tiled.withColumn("piece", F.col("node")).schema.simpleString()
    labelled = stage(tiled.groupBy(*_TILE_KEY).applyInArrow(label_tile, schema))
    tile_size = 1 << tile_bits
    border_cells = labelled.filter(
        f"cell_row % {tile_size} = 0 OR cell_col % {tile_size} = 0"
    )
    owned_cells = labelled.filter(_in_own_tile(tile_bits))
    merged = with_component(owned_cells, border_cells.withColumns(cell_centre()))
    return merged.select(*cells.columns, F.col("component").alias("region"))


def spill_levels(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Compute the minimum water level that connects each `wanted` cell to a `source` cell.

    Water flows between 4-connected cells and must reach the `elevation` of every cell on its path.
    Returns (cell_row, cell_col, level) for the reachable `wanted` cells.

    Each tile contracts its interior cells into its boundary and keeps only the lowest edges between
    boundary cells. These graphs are merged in blocks of 8x8 tiles and contracted again until one
    remains. A merged tile holds only boundaries, under two million edges even for the whole globe.
    Each `wanted` cell then follows its chain of outlets, which ends at the source if it is reachable.
    """
    tiled = _assign_tiles_with_halo(cells.withColumn("node", cell_to_node()), tile_bits)
    graph = _drain_tiles(
        tiled.select(*_TILE_KEY, "node", "elevation", "source", "wanted"), tile_bits
    )
    routes = graph.filter("is_outlet").selectExpr(
        "a AS node", "b AS outlet", "height AS level"
    )
    while tile_bits < _AXIS_BITS:
        edges = graph.filter("NOT is_outlet")
        fits_one_block = edges.count() <= block_rows(cells.sparkSession)
        merge_bits = _AXIS_BITS - tile_bits if fits_one_block else _MERGED_BITS
        tile_bits += merge_bits
        merged = edges.withColumns(
            {name: shiftright(name, merge_bits) for name in _TILE_KEY}
        )
        graph = _drain_tiles(merged, tile_bits)
        next_outlets = graph.filter("is_outlet").selectExpr(
            "a AS outlet", "b", "height"
        )
        routes = routes.join(next_outlets, "outlet", "left").selectExpr(
            "node", "coalesce(b, outlet) AS outlet", "greatest(level, height) AS level"
        )
    row, col = node_to_cell("node")
    reachable = routes.filter(F.col("outlet") == _SOURCE_NODE)
    return reachable.select(row.alias("cell_row"), col.alias("cell_col"), "level")


def _drain_tiles(tiled: DataFrame, tile_bits: int) -> DataFrame:
    """Contract tiles of cells or edges into (a, b, height) rows: boundary edges or outlets of `a`."""
    tile_size = 1 << tile_bits
    from_cells = "node" in tiled.columns
    if from_cells:
        tiled = tiled.withColumns(
            {name: F.col(name) + (_ORIGIN >> tile_bits) for name in _TILE_KEY}
        )

    def graph_from_cells(tile: pa.Table, tile_row: int, tile_col: int) -> tuple:
        ids, elevation, is_source, is_wanted = columns_to_numpy(
            tile.sort_by("node"), "node", "elevation", "source", "wanted"
        )
        a, b = lattice_edges(ids, (1, _STRIDE))
        height = np.concatenate(
            [np.maximum(elevation[a], elevation[b]), elevation[is_source]]
        )
        a = np.concatenate([a, np.flatnonzero(is_source)])
        b = np.concatenate([b, np.full(is_source.sum(), len(ids))])
        is_owned = (ids // _STRIDE // tile_size == tile_row) & (
            ids % _STRIDE // tile_size == tile_col
        )
        return (
            np.append(ids, _SOURCE_NODE),
            a,
            b,
            height,
            np.append(is_wanted & is_owned, False),
        )

    def graph_from_edges(tile: pa.Table) -> tuple:
        ids, a, b = renumber(*columns_to_numpy(tile, "a", "b"))
        return ids, a, b, tile["height"].to_numpy(), ids != _SOURCE_NODE

    def contract_tile(tile: pa.Table) -> pa.Table:
        key = [tile[name][0].as_py() for name in _TILE_KEY]
        ids, a, b, height, to_emit = (
            graph_from_cells(tile, *key) if from_cells else graph_from_edges(tile)
        )
        keep_mask = (
            (ids == _SOURCE_NODE)
            | (ids // _STRIDE % tile_size == 0)
            | (ids % _STRIDE % tile_size == 0)
        )
        outlet, level, (a, b, height) = contract_lowest_edges(keep_mask, a, b, height)
        to_emit = np.flatnonzero(to_emit if from_cells else to_emit & ~keep_mask)
        num_rows = len(a) + len(to_emit)
        return pa.table(
            {
                **{
                    name: np.full(num_rows, value)
                    for name, value in zip(_TILE_KEY, key)
                },
                "a": ids[np.concatenate([a, to_emit])],
                "b": ids[np.concatenate([b, outlet[to_emit]])],
                "height": np.concatenate([height, level[to_emit]]),
                "is_outlet": np.arange(num_rows) >= len(a),
            }
        )

    schema = "_tile_row bigint, _tile_col bigint, a bigint, b bigint, height double, is_outlet boolean"
    return stage(tiled.groupBy(*_TILE_KEY).applyInArrow(contract_tile, schema))
