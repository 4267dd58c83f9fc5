"""Exact nearest-neighbour joins at any distance, implemented with equi-joins and windows.

Each source row traverses the targets' `BoundingBoxTree`. At every level, the first targets in the
visited boxes give an upper bound on the match distance, and boxes beyond that bound are pruned. A
source therefore joins to a few dozen rows per level, regardless of the local target density.

Both DataFrames must have finite `lat` and `lon`. Sources have an `id`, which is used for
partitioning and need not be unique. The other target columns must be numeric. They are returned
with each match and act as ascending tie-breakers, in column order. Targets are read more than once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from ebbroute.functions.geometry import (
    EARTH_RADIUS_KM,
    POSITION,
    great_circle_km,
    unit_vector,
)
from ebbroute.operators.boxes import (
    BoundingBoxTree,
    extent_aggregates,
    max_distance_sql,
    min_distance_sql,
    expand_boxes,
    start_search,
)

_MILLIMETRES_PER_KM = 1_000_000


def join_nearest(
    sources: DataFrame,
    targets: DataFrame,
    *,
    count: int = 1,
    keep_ties: bool = False,
    reach: float = math.inf,
    layer: str | None = None,
    toll: str | None = None,
    stretch: float = 1.0,
    distance: str = "distance",
    rank: str | None = None,
    boxes: BoundingBoxTree | None = None,
) -> DataFrame:
    """Left-join each source row to its nearest targets on the longitude-latitude plane.

    :param count: number of nearest targets to find.
    :param keep_ties: return all targets tied for nearest.
    :param reach: maximum match distance, inclusive.
    :param layer: column in both DataFrames that must be equal for a match.
    :param toll: target column with an extra cost that is added to the distance for ranking.
    :param stretch: approximation factor; accept a target up to this many times the true distance.
    :param distance: name of the output column for the distance in degrees.
    :param rank: name of an optional output column for the 1-based rank of each source's matches.
    :param boxes: optional prebuilt tree of the targets for the same `count`, `layer` and `toll`.
    """
    if keep_ties and count > 1:
        raise ValueError("Ties can be kept for the first place only.")
    layer_cols = [layer] if layer else []
    toll_cols = [toll] if toll else []
    payload = toll_cols + [
        name for name in targets.columns if name not in (*POSITION, layer, toll)
    ]
    candidates = _find_candidates(
        sources,
        targets.select(*POSITION, *layer_cols, *payload),
        POSITION,
        payload,
        layers=layer_cols,
        count=None if keep_ties else count,
        reach=reach,
        toll=toll,
        stretch=stretch,
        boxes=boxes,
    )
    cost = f"_distance + {toll}" if toll else "_distance"
    order_by = [cost] if keep_ties else [cost, *payload, "_box"]
    nearest = _select_top_candidates(
        candidates, [*POSITION, *layer_cols], order_by, count
    )
    rank_exprs = [f"if(_box IS NULL, NULL, _rank) AS {rank}"] if rank else []
    return nearest.selectExpr(
        *sources.columns, *payload, f"_distance AS {distance}", *rank_exprs
    )


def join_nearest_on_globe(
    sources: DataFrame, targets: DataFrame, target_id: str
) -> DataFrame:
    """Add the `target_id` and `distance_km` of the nearest target by great-circle distance.

    Distances are compared to the millimetre, with ties broken by lowest id. The search uses 3D chord
    distance, which ranks targets the same way and needs no longitude wraparound handling.
    """
    xyz_cols = dict(zip(("_x", "_y", "_z"), unit_vector()))
    targets_xyz = targets.select(target_id, *POSITION).withColumns(xyz_cols)
    payload = [target_id, "lat AS _lat", "lon AS _lon"]
    slack = 2 / _MILLIMETRES_PER_KM / EARTH_RADIUS_KM
    candidates = _find_candidates(
        sources.withColumns(xyz_cols), targets_xyz, list(xyz_cols), payload, slack=slack
    )
    km = when(
        isnotnull("_box"), great_circle_km(*map(col, ("lat", "lon", "_lat", "_lon")))
    )
    order_by = [f"floor(distance_km * {_MILLIMETRES_PER_KM} + 0.5D)", target_id]
    nearest = _select_top_candidates(
        candidates.withColumn("distance_km", km), POSITION, order_by, 1
    )
    return nearest.select(*sources.columns, target_id, "distance_km")


def _find_candidates(
    sources: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    payload: Sequence[str],
    *,
    layers: Sequence[str] = (),
    count: int | None = 1,
    reach: float = math.inf,
    toll: str | None = None,
    stretch: float = 1.0,
    slack: float = 0.0,
    boxes: BoundingBoxTree | None = None,
) -> DataFrame:
    """Join each source row to a small superset of its nearest targets and add their `_distance`.

    If `count` is None, all targets tied for nearest are included. `slack` is the tolerance for ties.
    Every source row also gets one row with null target columns.
    """
    extent_cols = [*axes, toll] if toll else axes
    boxes = boxes or BoundingBoxTree(targets, extent_cols, layers, count)
    is_first = f"_offset < {count or 1}"
    first_target_aggs = [
        *extent_aggregates(extent_cols, "_first", is_first),
        f"count(*) >= {count or 1} AS _enough",
    ]

    min_dist = min_distance_sql(axes)
    max_dist = max_distance_sql(axes, "_first")
    min_cost = f"{min_dist} + _box_min_{toll}" if toll else min_dist
    max_cost = f"{max_dist} + _first_max_{toll}" if toll else max_dist
    expand_conditions = [f"{min_cost} <= _bound"]
    expand_conditions += [
        f"{name} >= _box_min_{name} AND {name} <= _box_max_{name}" for name in layers
    ]
    bound_conditions = [
        "_enough",
        *(f"_box_min_{name} = _box_max_{name}" for name in layers),
    ]
    if reach < math.inf:
        expand_conditions.append(f"{min_dist} <= {reach}D")
        bound_conditions.append(f"{max_dist} <= {reach}D")
    should_expand = " AND ".join(expand_conditions)
    upper_bound = f"if({' AND '.join(bound_conditions)}, {max_cost} + {slack}D, NULL)"

    source_window = f"PARTITION BY {', '.join(['_source', *axes, *layers])}"
    # Use a window to force the sort before the joins fan out. Later windows reuse the sort order.
    initial_bound = F.expr(f"min(double('inf')) OVER ({source_window})")
    frontier = start_search(sources).withColumn("_bound", initial_bound)
    for level in boxes.levels(*first_target_aggs):
        frontier = (
            expand_boxes(frontier, level, should_expand)
            .selectExpr(
                *sources.columns,
                "_source",
                "coalesce(_box, _open) AS _open",
                f"least(({min_cost}) * {stretch}D, {upper_bound}) AS _promise",
                f"min(least(_bound, {upper_bound})) OVER ({source_window}) AS _bound",
            )
            .filter("_open < 0 OR _promise <= _bound")
        )
    candidates = expand_boxes(frontier, boxes.points(*payload), should_expand)
    return candidates.withColumn(
        "_distance", F.expr(f"if(_box IS NULL, NULL, {min_dist})")
    )


def _select_top_candidates(
    candidates: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    count: int,
) -> DataFrame:
    """Keep the top `count` candidates per source, using dense rank so duplicate sources all match."""
    window = (
        f"PARTITION BY {', '.join(['_source', *partition_by])} "
        f"ORDER BY {', '.join(f'{expr} NULLS LAST' for expr in order_by)}"
    )
    ranked = candidates.selectExpr("*", f"dense_rank() OVER ({window}) AS _rank")
    return ranked.filter(f"_rank <= {count} AND (_rank = 1 OR _box IS NOT NULL)")
