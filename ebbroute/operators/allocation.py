"""Greedy allocation of evacuees to capacity-constrained cities, in order of distance.

Places are (id, lat, lon, people) and cities are (destination_id, lat, lon, room). Moves are
(id, destination_id, num_evacuees, distance).

Greedy allocation is equivalent to deferred acceptance (Gale and Shapley, 1962): people propose to
the nearest city that has not rejected them, and a city over capacity rejects its farthest
proposals. A rejection is final regardless of which proposals caused it, so blocks of places can be
processed independently. Only tentatively accepted proposals are stored, roughly one per place and
one per city, regardless of spatial density.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, floor, least, sequence

from ebbroute.kernels.allocation import allocate_nearest_first
from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.operators.blocks import (
    build_block_filter,
    group_by_block,
    assign_spatial_blocks,
)
from ebbroute.operators.ordered import assign_range_slices, with_prefix_sum
from ebbroute.workspace import discard, stage_table

MOVE_COLUMNS = ["id", "destination_id", "num_evacuees", "distance"]

_PRIORITY_COLUMNS = ["distance", "id"]
_CLAIM_SCHEMA = (
    "block int, id bigint, destination_id bigint, num_evacuees bigint, distance double"
)


def subtract_moves(df: DataFrame, key: str, amount: str, moves: DataFrame) -> DataFrame:
    """Subtract moved evacuees from `amount` by `key` and keep rows with a positive remainder."""
    used = moves.groupBy(key).agg(F.sum("num_evacuees").alias("_used"))
    remaining = df.join(used, key, "left").withColumn(
        amount, expr(f"{amount} - coalesce(_used, 0)")
    )
    return remaining.filter(F.col(amount) > 0).drop("_used")


def assign_nearest_first(
    places: DataFrame, cities: DataFrame, reach: float
) -> DataFrame:
    """Greedily allocate evacuees to cities within `reach` and return the resulting moves.

    Place-city pairs are ordered by distance and ids, and each moves as many people as possible.
    After each iteration, a cutoff is set for every city whose proposals across blocks exceed its
    capacity. Only blocks with rejected proposals are recomputed in the next iteration.
    """
    places, blocks = assign_spatial_blocks(places, "id")
    cities = cities.selectExpr("*", "double('inf') AS last_distance", "0L AS last_id")
    proposals = stage_table(_claim(places, None, cities, blocks, reach))
    while True:
        demand = proposals.groupBy("destination_id").agg(
            F.sum("num_evacuees").alias("intake")
        )
        full_cities = demand.join(cities, "destination_id").filter("intake >= room")
        if full_cities.filter("intake > room").isEmpty():
            return proposals.select(*MOVE_COLUMNS)

        sliced = assign_range_slices(proposals, "destination_id", _PRIORITY_COLUMNS)
        cumulative = with_prefix_sum(
            sliced, "destination_id", _PRIORITY_COLUMNS, "num_evacuees", "before"
        )
        with_capacity = stage_table(
            cumulative.join(cities, "destination_id").selectExpr(
                *proposals.columns, "room - before AS free"
            )
        )
        cutoffs = with_capacity.filter("free BETWEEN 1 AND num_evacuees")
        cutoff_updates = {
            f"last_{name}": coalesce(name, f"last_{name}") for name in _PRIORITY_COLUMNS
        }
        stale_tables = proposals, cities, with_capacity
        cities = stage_table(
            cities.join(cutoffs, "destination_id", "left").withColumns(cutoff_updates)[
                cities.columns
            ]
        )
        has_rejections = build_block_filter(with_capacity, "free < num_evacuees")
        accepted = with_capacity.filter(has_rejections & (F.col("free") > 0))
        accepted = accepted.withColumn("num_evacuees", least("num_evacuees", "free"))
        recomputed = _claim(
            places.filter(has_rejections), accepted, cities, blocks, reach
        )
        proposals = stage_table(
            proposals.filter(~has_rejections).unionByName(recomputed)
        )
        discard(*stale_tables)


def _replicate_cities_to_blocks(
    places: DataFrame, cities: DataFrame, reach: float
) -> DataFrame:
    """Replicate each city to every block (`visitor`) that may have a place within `reach`."""
    cell_size = max(1.001 * reach, 1e-9)
    row = floor(F.col("lat") / cell_size).alias("row")
    col = floor(F.col("lon") / cell_size).alias("col")
    cells = places.select(F.col("block").alias("visitor"), row, col).distinct()
    for axis in ("row", "col"):
        cells = cells.withColumn(
            axis, explode(sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    replicated = (
        cities.select("*", row, col)
        .join(cells.distinct(), ["row", "col"])
        .drop("row", "col")
    )
    # Re-alias the columns to avoid self-join ambiguity: places and cities may share a source table.
    return replicated.toDF(*replicated.columns)


def _claim(
    places: DataFrame,
    accepted: DataFrame | None,
    cities: DataFrame,
    blocks: int,
    reach: float,
) -> DataFrame:
    """Run deferred acceptance within each block, starting from its `accepted` proposals."""

    def to_arrays(table: pa.Table, *names: str) -> dict[str, np.ndarray]:
        coords = np.column_stack(columns_to_numpy(table, "lat", "lon"))
        return dict(zip(names, columns_to_numpy(table, *names)), site=coords)

    def allocate_block(rows: pa.Table, nearby_cities: pa.Table) -> pa.Table:
        place_data = to_arrays(
            rows.filter(rows["people"].is_valid()).sort_by("lat"), "id", "people"
        )
        nearby_cities = nearby_cities.sort_by("destination_id")
        city_data = to_arrays(
            nearby_cities, "destination_id", "room", "last_distance", "last_id"
        )
        place_ids, city_ids, amount, distance = columns_to_numpy(
            rows.filter(rows["people"].is_null()), *MOVE_COLUMNS
        )
        id_order = np.argsort(place_data["id"])
        place_idx = id_order[
            np.searchsorted(place_data["id"], place_ids, sorter=id_order)
        ]
        initial_proposals = [
            place_idx,
            np.searchsorted(city_data["destination_id"], city_ids),
            distance,
            amount,
        ]
        place_idx, city_idx, distance, amount = allocate_nearest_first(
            place_data, city_data, initial_proposals, reach
        )
        moves = pa.table(
            [
                place_data["id"][place_idx],
                city_data["destination_id"][city_idx],
                amount,
                distance,
            ],
            MOVE_COLUMNS,
        )
        pairs = moves.group_by(["id", "destination_id", "distance"])
        moves = pairs.aggregate([("num_evacuees", "sum")])
        moves = moves.rename_columns({"num_evacuees_sum": "num_evacuees"})
        return moves.append_column("block", pa.repeat(rows["block"][0], len(moves)))

    if accepted is None:
        accepted = places.sparkSession.createDataFrame([], _CLAIM_SCHEMA).limit(0)
    combined = places.unionByName(accepted, allowMissingColumns=True)
    city_groups = group_by_block(
        _replicate_cities_to_blocks(places, cities, reach), blocks, "visitor"
    )
    return (
        group_by_block(combined, blocks)
        .cogroup(city_groups)
        .applyInArrow(allocate_block, _CLAIM_SCHEMA)
    )
