"""Assignment of people to capacity-constrained cities at near-minimum total distance.

Sites a negligible distance apart are pooled, so a dense cluster costs little more to solve than a
single place. The map is partitioned into tiles a few times `reach` wide. Each is solved with a halo
of pools from neighbouring tiles, and emits moves and prices only for the places and cities it owns.

Any set of prices gives a dual lower bound on the cost of every feasible plan: the sum of each
person's cheapest option, minus the total price of all capacity. A plan is returned only when its
cost, at true distances, is close to that bound. Otherwise the solver retries with smaller pools and
larger tiles, which in the worst case reduces to the original problem.

See `ebbroute.operators.allocation` for the schemas of places, cities and moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    rint,
    sequence,
    xxhash64,
)

from ebbroute.functions.aggregates import total
from ebbroute.functions.geometry import POSITION
from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.kernels.transport import RESOLUTION, Auction
from ebbroute.operators.allocation import MOVE_COLUMNS
from ebbroute.operators.lookup import join_summary
from ebbroute.operators.nearest import join_nearest
from ebbroute.workspace import cpu_bound_parallelism, discard, stage_table

_TILE_SIZE_IN_REACHES = 8
_MARGIN_FRACTION = 3 / 8
_POOL_ROWS = 1000

# Offset the grid by a third of a tile so that every tile boundary moves when the tile size doubles.
_TILE_SHIFT = 1 / 3

_SOLUTION_SCHEMA = (
    "source bigint, target bigint, amount bigint, length double, price double"
)


def assign_min_cost(
    places: DataFrame, cities: DataFrame, reach: float, penalty: float, tolerance: float
) -> DataFrame:
    """Return moves no longer than `reach` whose total cost is within `tolerance` of the optimum.

    The cost per person is the distance travelled, or `penalty` if unassigned. The plan depends only
    on these arguments, not on the session configuration.
    """
    if min(reach, penalty, tolerance) <= 0:
        raise ValueError("Reach, penalty and tolerance must be positive.")
    sites = places.selectExpr(
        "false AS is_city", "id", *POSITION, "people AS amount"
    ).union(cities.selectExpr("true", "destination_id", *POSITION, "room"))
    cell_size = tolerance * reach / 8
    tile_size = _TILE_SIZE_IN_REACHES * reach
    while True:
        members = stage_table(_assign_pools(sites, cell_size))
        solution = stage_table(
            _solve_tiles(members, tile_size, reach, penalty, tolerance / 2)
        )
        moves = stage_table(
            _disaggregate_flows(solution, members).filter(col("distance") <= reach)
        )
        prices = solution.filter("price IS NOT NULL").selectExpr(
            "target AS pool", "price"
        )
        priced_cities = stage_table(
            members.join(prices, "pool").select(*POSITION, "amount", "price")
        )
        cost, lower_bound, num_people = _cost_and_lower_bound(
            places, moves, priced_cities, reach, penalty
        )
        discard(members, solution, priced_cities)
        if cost <= (1 + tolerance) * lower_bound + num_people * penalty * RESOLUTION:
            return moves
        discard(moves)
        cell_size = min(cell_size / 4, tolerance * cost / num_people / 8)
        tile_size = 2 * tile_size


def _prefix_sum(value_col: str, window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(running_window) - col(value_col)


def _assign_pools(sites: DataFrame, cell_size: float) -> DataFrame:
    """Add each site's `pool` and `start`, the exclusive prefix sum of `amount` within that pool."""
    cell = xxhash64("is_city", *(rint(col(axis) / cell_size) for axis in POSITION))
    sites = sites.withColumn("cell", cell)
    salt = pmod(xxhash64("id"), ceil(col("count") / _POOL_ROWS))
    return (
        join_summary(sites, sites.groupBy("cell").count(), ["cell"])
        .withColumn("pool", xxhash64("cell", salt))
        .withColumn(
            "start", _prefix_sum("amount", Window.partitionBy("pool").orderBy("id"))
        )
        .drop("cell", "count")
    )


def _solve_tiles(
    members: DataFrame, tile_size: float, reach: float, penalty: float, tolerance: float
) -> DataFrame:
    """Solve each tile for the `amount` moved from `source` to `target` pools and each target's `price`."""

    def solve_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("lat", "ascending"), ("pool", "ascending")])
        pool_tables = tile.filter(pc.invert(tile["is_city"])), tile.filter(
            tile["is_city"]
        )
        places, cities = (
            np.column_stack(columns_to_numpy(table, *POSITION, "half_lat", "half_lon"))
            for table in pool_tables
        )
        (source, people, owns_place), (target, capacity, owns_city) = (
            columns_to_numpy(table, "pool", "amount", "is_own") for table in pool_tables
        )
        price, moves = Auction(places, people, cities, capacity, reach, penalty).solve(
            tolerance
        )
        place_idx, city_idx, distance, amount = (
            column[owns_place[moves[0]]] for column in moves
        )
        flows = {
            "source": source[place_idx],
            "target": target[city_idx],
            "amount": amount,
            "length": distance,
        }
        prices = {"target": target[owns_city], "price": price[owns_city]}
        return pa.concat_tables(
            map(pa.table, (flows, prices)), promote_options="default"
        )

    def to_tile(axis: str, margins: int = 0) -> Column:
        return floor(col(axis) / tile_size + _TILE_SHIFT + margins * _MARGIN_FRACTION)

    pools = members.groupBy("pool", "is_city").agg(
        F.sum("amount").alias("amount"),
        *(expr(f"(max({axis}) + min({axis})) / 2").alias(axis) for axis in POSITION),
        *(
            expr(f"(max({axis}) - min({axis})) / 2").alias(f"half_{axis}")
            for axis in POSITION
        ),
    )
    return (
        pools.withColumn(
            "row", explode(sequence(to_tile("lat", -1), to_tile("lat", 1)))
        )
        .withColumn("col", explode(sequence(to_tile("lon", -1), to_tile("lon", 1))))
        .withColumn(
            "is_own", (col("row") == to_tile("lat")) & (col("col") == to_tile("lon"))
        )
        .repartition(cpu_bound_parallelism(members.sparkSession), "row", "col")
        .groupBy("row", "col")
        .applyInArrow(solve_tile, _SOLUTION_SCHEMA)
    )


def _disaggregate_flows(solution: DataFrame, members: DataFrame) -> DataFrame:
    """Split pool-level flows into site-level moves, dropping any excess over a city pool's capacity.

    Prefix sums map a pool's flows and members to intervals. A move is the intersection of a flow's
    interval with those of a place and a city.
    """
    flows = solution.filter("amount IS NOT NULL").withColumns(
        {
            "sent": _prefix_sum(
                "amount", Window.partitionBy("source").orderBy("length", "target")
            ),
            "taken": _prefix_sum(
                "amount", Window.partitionBy("target").orderBy("length", "source")
            ),
        }
    )
    places = members.filter("NOT is_city").selectExpr(
        "pool AS source", "id", *POSITION, "start", "amount AS people"
    )
    cities = members.filter("is_city").selectExpr(
        "pool AS target",
        "id AS destination_id",
        "struct(lat, lon, start, amount AS room) AS city",
    )
    overlap_start = "greatest(0, start - sent, city.start - taken)"
    overlap_end = "least(amount, start + people - sent, city.start + city.room - taken)"
    d_lat = "(lat - city.lat)"
    d_lon = "(lon - city.lon)"
    return (
        flows.join(places, "source")
        .filter("start < sent + amount AND sent < start + people")
        .join(cities, "target")
        .withColumn("num_evacuees", expr(f"{overlap_end} - {overlap_start}"))
        .withColumn("distance", expr(f"sqrt({d_lat} * {d_lat} + {d_lon} * {d_lon})"))
        .filter("num_evacuees > 0")
        .select(*MOVE_COLUMNS)
    )


def _cost_and_lower_bound(
    places: DataFrame,
    moves: DataFrame,
    priced_cities: DataFrame,
    reach: float,
    penalty: float,
) -> tuple[float, float, int]:
    """Return the plan's cost, the dual lower bound given by the prices, and the number of people."""
    cheapest = join_nearest(
        places, priced_cities.drop("amount"), reach=reach, toll="price"
    )
    place_terms = cheapest.select(
        "people",
        (col("people") * penalty).alias("cost"),
        (col("people") * least(expr("distance + price"), lit(penalty))).alias("bound"),
    )
    move_terms = moves.select(
        (col("num_evacuees") * (col("distance") - penalty)).alias("cost")
    )
    capacity_terms = priced_cities.selectExpr("-amount * price AS bound")
    terms = place_terms.unionByName(move_terms, True).unionByName(capacity_terms, True)
    return tuple(terms.agg(total("cost"), total("bound"), total("people")).first())
