"""Partitioning of rows into compact, evenly sized spatial blocks, regardless of spatial skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, spark_partition_id

from ebbroute.functions.geometry import with_z_order
from ebbroute.workspace import block_rows, stage


def assign_spatial_blocks(df: DataFrame, *id_columns: str) -> tuple[DataFrame, int]:
    """Stage `df`, add a `block` id, and return the result with the number of blocks.

    Blocks are range partitions of a Z-order curve, so they cover less area in dense regions. Rows
    at the same position are split by `id_columns`; rows that also match on those share a block.
    """
    df = stage(df)
    num_blocks = math.ceil(df.count() / block_rows(df.sparkSession))
    if num_blocks <= 1:
        return df.withColumn("block", lit(0)), 1
    partitioned = (
        with_z_order(df, "_curve")
        .repartitionByRange(num_blocks, "_curve", *id_columns)
        .drop("_curve")
    )
    return stage(partitioned.withColumn("block", spark_partition_id())), num_blocks


def group_by_block(
    df: DataFrame, num_blocks: int, column: str = "block"
) -> GroupedData:
    """Group rows by block with one task per block, avoiding hash partitioning collisions."""
    return df.repartitionById(num_blocks, column).groupBy(column)


def group_by_key_bucket(df: DataFrame, key: str, row_count: int) -> GroupedData:
    """Hash-bucket about `row_count` rows into blocks by `key`. Assumes few rows per key."""
    num_blocks = 1 + row_count // block_rows(df.sparkSession)
    return group_by_block(
        df.withColumn("block", pmod(F.hash(key), lit(num_blocks))), num_blocks
    )


def build_block_filter(df: DataFrame, condition: str) -> Column | None:
    """Return a predicate for blocks with a row matching `condition`, or None if there are none."""
    block_ids = df.filter(condition).agg(collect_set("block")).first()[0]
    return expr(f"block IN ({', '.join(map(str, block_ids))})") if block_ids else None
