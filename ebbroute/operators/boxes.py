"""A packed R-tree over target points, with one table per level, searched by joining top-down.

Targets are indexed along a space-filling curve. A few dozen consecutive targets form a bounding
box, a few dozen consecutive boxes form a parent box, and so on (Kamel and Faloutsos, 1993). Boxes
are sized by row count rather than area, so each join key matches at most a few dozen rows,
regardless of spatial skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.types import NumericType

from ebbroute.functions.geometry import POSITION, with_z_order
from ebbroute.operators.ordered import with_row_index, top_n_per_group
from ebbroute.workspace import (
    block_rows,
    max_broadcast_rows,
    cpu_bound_parallelism,
    stage,
)

MAX_FAN_OUT = 32

# Sentinel `_open` value for a row with no box to expand. Salted by source to avoid a hot join key.
CLOSED_BOX_SQL = "-1L - abs(bigint(_source))"


def _norm_sql(components: Sequence[str]) -> str:
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def min_distance_sql(axes: Sequence[str]) -> str:
    """Return SQL for the distance from a row to its box, a lower bound for any target inside."""
    return _norm_sql(
        [f"greatest(_box_min_{a} - {a}, {a} - _box_max_{a}, 0D)" for a in axes]
    )


def max_distance_sql(axes: Sequence[str], prefix: str = "_box") -> str:
    """Return SQL for the distance from a row to the farthest corner of its box."""
    return _norm_sql(
        [f"greatest({a} - {prefix}_min_{a}, {prefix}_max_{a} - {a})" for a in axes]
    )


def extent_aggregates(
    columns: Sequence[str], prefix: str = "_box", condition: str = "true"
) -> list[str]:
    """Return SQL min and max aggregates for each column over the targets matching `condition`."""
    bounds = [(agg, name) for name in columns for agg in ("min", "max")]
    return [
        f"{agg}(if({condition}, {name}, NULL)) AS {prefix}_{agg}_{name}"
        for agg, name in bounds
    ]


def start_search(sources: DataFrame) -> DataFrame:
    """Create two search rows per source: one at the root box and one closed (`CLOSED_BOX_SQL`).

    Both have the same `_source` hash, which is used as the partition key.
    """
    hashed = sources.withColumn("_source", F.hash("id", *POSITION))
    partitioned = hashed.repartition(
        cpu_bound_parallelism(sources.sparkSession), "_source"
    )
    return partitioned.selectExpr("*", f"explode(array(0L, {CLOSED_BOX_SQL})) AS _open")


def expand_boxes(frontier: DataFrame, level: DataFrame, condition: str) -> DataFrame:
    """Join rows to their open box's children that match `condition`. Closed rows get nulls."""
    joined = frontier.join(level, expr(f"_open = _within AND {condition}"), "left")
    return joined.filter("_open < 0 OR _box IS NOT NULL")


def _index_along_curve(
    targets: DataFrame, layers: Sequence[str], wanted: int | None
) -> tuple[DataFrame, int]:
    """Return staged targets with a Z-order index `_number`, and an upper bound on their count."""
    sort_columns = [*layers, "_curve", *POSITION]
    tiebreakers = [name for name in targets.columns if name not in sort_columns]
    row_count = targets.count()
    fits_one_task = row_count <= block_rows(targets.sparkSession)
    targets = with_z_order(
        targets.repartition(1) if fits_one_task else targets, "_curve"
    )
    if wanted:
        targets = top_n_per_group(targets, sort_columns, tiebreakers, wanted)
    if not fits_one_task:
        return with_row_index(targets, sort_columns, "_number")
    sorted_targets = targets.sortWithinPartitions(*sort_columns)
    return (
        stage(
            sorted_targets.withColumn("_number", monotonically_increasing_id())
        ).coalesce(1),
        row_count,
    )


class BoundingBoxTree:
    """A bounding box hierarchy over targets with `lat` and `lon`. All columns must be numeric.

    Each search row stores the next box to expand in `_open`, and `expand_boxes` joins it to the
    next level. A level is broadcast if its row count is small enough, and shuffled otherwise.

    :param measures: columns whose min and max are recorded for each box.
    :param layers: leading sort columns, which keep targets with equal values contiguous.
    :param wanted: number of targets a search requests. Every full box holds at least this many.
        At most this many are kept per position: those that sort first by the remaining columns.
    """

    def __init__(
        self,
        targets: DataFrame,
        measures: Sequence[str] = POSITION,
        layers: Sequence[str] = (),
        wanted: int | None = None,
    ):
        if not all(isinstance(field.dataType, NumericType) for field in targets.schema):
            raise TypeError(
                "Targets may have numeric columns only, so that rows bound their size."
            )
        self._targets, self._count = _index_along_curve(targets, layers, wanted)
        self._measures = [*measures, *layers]

        depth = math.ceil(math.log(max(self._count, 2), MAX_FAN_OUT))
        fan_out = math.ceil(max(self._count, 2) ** (1 / depth))
        sizes = (
            max(fan_out, wanted or 1) * fan_out**height
            for height in reversed(range(depth - 1))
        )
        self._sizes = [size for size in sizes if size < self._count] + [1]

    def levels(self, *aggregates: str) -> Iterator[DataFrame]:
        """Yield each level top-down, with its `_box` ids, `extent_aggregates` and `aggregates`.

        `aggregates` are SQL expressions and may use `_offset`, a target's index within its box.
        """
        for level, size in enumerate(self._sizes[:-1]):
            boxes = (
                self._targets.withColumn("_offset", expr(f"_number % {size}"))
                .groupBy(expr(f"_number div {size} AS _box"))
                .agg(*map(expr, [*extent_aggregates(self._measures), *aggregates]))
            )
            yield self._joinable(boxes, level)

    def points(self, *columns: str) -> DataFrame:
        """Return the leaf level, where each box is a single target, with the given `columns`."""
        bounds = [
            f"{m} AS _box_{bound}_{m}"
            for m in self._measures
            for bound in ("min", "max")
        ]
        points = self._targets.selectExpr("_number AS _box", *bounds, *columns)
        return self._joinable(points, len(self._sizes) - 1)

    def _joinable(self, boxes: DataFrame, level: int) -> DataFrame:
        fan_out = (
            self._sizes[level - 1] // self._sizes[level] if level else self._count + 1
        )
        boxes = boxes.withColumn("_within", expr(f"_box div {fan_out}"))
        can_broadcast = self._count / self._sizes[level] <= max_broadcast_rows(
            boxes.sparkSession
        )
        return broadcast(boxes) if can_broadcast else boxes
