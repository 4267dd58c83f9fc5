"""Fixed-radius joins and aggregations on the longitude-latitude plane."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ebbroute.functions.aggregates import total
from ebbroute.functions.geometry import POSITION, planar_distance
from ebbroute.operators.boxes import (
    CLOSED_BOX_SQL,
    BoundingBoxTree,
    max_distance_sql,
    min_distance_sql,
    expand_boxes,
    start_search,
)
from ebbroute.workspace import stage

BUCKET_KEY = ["_bucket_row", "_bucket_col"]

# Buckets with more right-side rows than this are salted across several join keys.
PARTNERS_PER_KEY = 1_000


def with_totals_within(
    sources: DataFrame, targets: DataFrame, radius: float
) -> DataFrame:
    """Add to each source row the sums of the targets' integer columns within `radius`.

    Sources must be distinct rows with an `id`. A bounding box entirely inside the radius contributes
    its totals without being expanded, so the cost stays low even with millions of points in range.
    """
    value_cols = [name for name in targets.columns if name not in POSITION]
    sum_exprs = [total(name).alias(name) for name in value_cols]
    boxes = BoundingBoxTree(targets.groupBy(*POSITION).agg(*sum_exprs))
    levels = [
        *boxes.levels(*(f"sum({name}) AS _box_{name}" for name in value_cols)),
        boxes.points(*(f"{name} AS _box_{name}" for name in value_cols)),
    ]
    intersects_radius = f"{min_distance_sql(POSITION)} <= {radius}D"
    exceeds_radius = f"{max_distance_sql(POSITION)} > {radius}D"
    frontier = start_search(sources).withColumns(dict.fromkeys(value_cols, expr("0L")))
    for level in levels:
        frontier = expand_boxes(frontier, level, intersects_radius).selectExpr(
            *sources.columns,
            "_source",
            f"if({exceeds_radius}, _box, {CLOSED_BOX_SQL}) AS _open",
            *(f"if(_open < 0, {name}, _box_{name}) AS {name}" for name in value_cols),
        )
    return frontier.groupBy("_source", *sources.columns).agg(*sum_exprs).drop("_source")


def assign_bucket(points: DataFrame, side: float) -> DataFrame:
    """Add the `BUCKET_KEY` columns of the grid bucket that contains each point."""
    bucket_exprs = [floor(col("lat") / side), floor(col("lon") / side)]
    return points.withColumns(dict(zip(BUCKET_KEY, bucket_exprs)))


def replicate_to_nearby_buckets(points: DataFrame, side: float) -> DataFrame:
    """Replicate each point to every grid bucket (`BUCKET_KEY`) that may be within `side` of it."""
    padded_radius = side * (1 + 1e-6)
    for name, axis in zip(BUCKET_KEY, (col("lat"), col("lon"))):
        bucket_range = sequence(
            floor((axis - padded_radius) / side), floor((axis + padded_radius) / side)
        )
        points = points.withColumn(name, explode(bucket_range))
    return points


def join_within_radius(
    left: DataFrame, right: DataFrame, radius: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows that are at most `radius` apart and equal in the `on` columns.

    The result has the position of the left row, the other columns of both sides, and `distance`.
    Runs as an equi-join on grid buckets, with skewed buckets salted. `right` is read twice.
    """
    join_keys = [*on, *BUCKET_KEY]
    left = replicate_to_nearby_buckets(left, radius)
    right = assign_bucket(right, radius).withColumnsRenamed(
        {"lat": "_lat", "lon": "_lon"}
    )

    num_salts = ceil(count("*") / PARTNERS_PER_KEY).alias("_salts")
    skewed_keys = stage(right.groupBy(*join_keys).agg(num_salts).filter("_salts > 1"))
    if not skewed_keys.isEmpty():
        num_salts = coalesce("_salts", lit(1))
        all_salts = explode(sequence(lit(0), num_salts - 1))
        row_salt = pmod(xxhash64(*right.columns), num_salts)
        left = (
            left.join(skewed_keys, join_keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        right = (
            right.join(skewed_keys, join_keys, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        join_keys = [*join_keys, "_salt"]

    pairs = left.join(right, join_keys).withColumn(
        "distance", planar_distance("lat", "lon", "_lat", "_lon")
    )
    return pairs.filter(col("distance") <= radius).drop(
        *BUCKET_KEY, "_salt", "_lat", "_lon"
    )
