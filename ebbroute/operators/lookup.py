"""Key lookups against very large tables, optimised for small key sets and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    explode,
    expr,
    floor,
    xxhash64,
)

from ebbroute.functions.geometry import EARTH_RADIUS_KM, unit_vector
from ebbroute.workspace import max_broadcast_rows, fits_broadcast, stage


def prefilter_by_keys(
    table: DataFrame,
    staged_keys: DataFrame,
    key_columns: list[str],
    invert: bool = False,
) -> DataFrame:
    """Filter `table` to rows whose key may be in `staged_keys`, using a broadcast Bloom filter.

    The table is not shuffled, so key skew has no effect. Each key sets three bits in one word of
    the filter. Its size is capped, so the false positive rate rises as it fills up. Rows with the
    same key are kept or dropped together. With `invert`, return the rejected rows instead.
    """
    num_words = min(
        staged_keys.count() // 4 + 1, max_broadcast_rows(table.sparkSession)
    )
    if not num_words:
        return table.limit(0) if invert else table
    hash_sql = f"xxhash64({', '.join(key_columns)})"
    word_idx = expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}")
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmask = expr(" | ".join(bits))
    bloom_filter = staged_keys.select(*_cast_key_columns(table, key_columns)).groupBy(
        word_idx.alias("_word")
    )
    bloom_filter = bloom_filter.agg(bit_or(bitmask).alias("_marks"))
    might_contain = (word_idx == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_marks")) == 0
    )
    return table.join(
        broadcast(bloom_filter), might_contain, "left_anti" if invert else "left_semi"
    )


def filter_by_keys(
    table: DataFrame, staged_keys: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Semi-join `table` to already distinct `staged_keys`, broadcasting them if small enough."""
    keys = staged_keys.select(*key_columns)
    if fits_broadcast(keys):
        return table.join(broadcast(keys), key_columns, "left_semi")
    return prefilter_by_keys(table, keys, key_columns).join(
        keys, key_columns, "left_semi"
    )


def prefilter_by_distance(
    table: DataFrame, staged_points: DataFrame, radius_km: float
) -> DataFrame:
    """Return a superset of the rows of `table` within `radius_km` of any of `staged_points`.

    The table is returned unfiltered if there are too many points to broadcast. Positions are
    matched on a 3D grid, which needs no special handling for the poles or the antimeridian.
    """
    if not fits_broadcast(staged_points):
        return table
    axes = [axis * (EARTH_RADIUS_KM / (2 * radius_km)) for axis in unit_vector()]
    corners = product(*((floor(axis - 0.5), floor(axis + 0.5)) for axis in axes))
    cell_hashes = explode(array(*(F.hash(*corner) for corner in corners))).alias(
        "_cube"
    )
    is_near = F.hash(*map(floor, axes)) == col("_cube")
    return table.join(
        broadcast(staged_points.select(cell_hashes)), is_near, "left_semi"
    )


def _cast_key_columns(table: DataFrame, key_columns: list[str]) -> list[Column]:
    """Cast keys to their types in `table`, as equal numbers of different types hash differently."""
    return [
        col(name).try_cast(table.schema[name].dataType).alias(name)
        for name in key_columns
    ]


def join_summary(
    df: DataFrame, summary: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Left-join `df` to a `summary` aggregated by `key_columns`, handling skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. Adding a hash of the
    key to the join keys forces a separate shuffle of the summary after its aggregation.
    """
    left = df.withColumn("_hash", xxhash64(*_cast_key_columns(summary, key_columns)))
    right = summary.withColumn("_hash", xxhash64(*key_columns))
    return left.join(right, ["_hash", *key_columns], "left").drop("_hash")


def look_up(
    df: DataFrame,
    table: DataFrame,
    key_columns: list[str],
    aggregate: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> DataFrame:
    """Left-join `df` to `aggregate(table)`, which must have one fixed-width row per key.

    If `df` is small enough, its keys are broadcast to filter `table` during the scan. The aggregated
    result then has no more rows than `df`, so it is broadcast too. Otherwise the scan is filtered
    with `prefilter_by_keys`, and both sides are shuffled.
    """
    df = stage(df)
    if fits_broadcast(df):
        matches = table.join(
            broadcast(df.select(*key_columns)), key_columns, "left_semi"
        )
        return df.join(broadcast(aggregate(matches)), key_columns, "left")
    return join_summary(
        df, aggregate(prefilter_by_keys(table, df, key_columns)), key_columns
    )
