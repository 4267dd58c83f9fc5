"""Ranking and ordered window operations for groups too large for one task.

Rank filters need no special handling: Spark applies the limit in every map task before the
shuffle. Prefix sums and lead have no such optimisation, so they run on range slices of each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ebbroute.functions.aggregates import total
from ebbroute.workspace import block_rows, stage

Columns = Sequence[str | Column]

_MAX_TASKS = 10_000

# Number of low bits in `monotonically_increasing_id` that hold the row offset within a partition.
_OFFSET_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col` if given."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    col_name = rank_col or "_rank"
    return df.withColumn(col_name, row_number).filter(col(col_name) <= n).drop("_rank")


def min_rows_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return all rows tied for first place in each group."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def get_latest_rows(
    df: DataFrame, keys: Columns, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest values in `version_cols`."""
    return top_n_per_group(df, keys, [desc(column) for column in version_cols], 1)


def repeat_rows(staged: DataFrame) -> DataFrame:
    """Repeat each row of a staged DataFrame `copies` times. `copies` must be positive.

    For large outputs, the copies are split into batches and repartitioned before being exploded.
    """
    batch_size = block_rows(staged.sparkSession)
    repeated = staged.filter("copies > 1")
    num_partitions = min(
        repeated.agg(total("copies")).first()[0] // batch_size, _MAX_TASKS
    )
    if num_partitions > 1:
        batch_starts = f"sequence(0L, copies - 1, {batch_size}L)"
        batch_counts = (
            f"transform({batch_starts}, done -> least(copies - done, {batch_size}))"
        )
        batches = repeated.withColumn(
            "copies", explode(expr(batch_counts))
        ).repartition(num_partitions)
        staged = staged.filter("copies = 1").unionByName(batches)
    return staged.withColumn("copies", expr("explode(sequence(1L, copies))")).drop(
        "copies"
    )


def with_row_index(
    df: DataFrame, order_by: Columns, output_col: str
) -> tuple[DataFrame, int]:
    """Sort and stage `df`, then return it with a 0-based row index, along with its row count.

    Rows are numbered within each partition. Only partition counts are collected, to compute offsets.
    """
    staged = stage(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_OFFSET_BITS}))"
    offset = f"{output_col} % {2**_OFFSET_BITS}"
    counts = dict(staged.groupBy(expr(partition_id)).count().collect())
    starts = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    row_index = expr(
        f"get(array({', '.join(map(str, starts))}), {partition_id}) + {offset}"
    )
    return staged.withColumn(output_col, row_index), starts[-1]


def assign_range_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `key` and `order_by`, and stage it with the partition id as `slice`."""
    return stage(
        df.repartitionByRange(key, *order_by).withColumn("slice", spark_partition_id())
    )


def with_lead(
    sliced: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a struct of `order_col` and `value_col` from the group's next row; null on its last row.

    Expects the output of `assign_range_slices`. `order_col` must be unique within a group.
    """
    entry = struct(order_col, value_col)
    first_entries = sliced.groupBy(key, "slice").agg(F.min(entry).alias("_head"))
    next_slice_entry = lead("_head").over(Window.partitionBy(key).orderBy("slice"))
    lead_in_slice = lead(entry).over(
        Window.partitionBy(key, "slice").orderBy(order_col)
    )
    joined = sliced.join(
        first_entries.select(key, "slice", next_slice_entry.alias("_beyond")),
        [key, "slice"],
    )
    return joined.withColumn(output_col, coalesce(lead_in_slice, "_beyond")).drop(
        "_beyond"
    )


def with_prefix_sum(
    sliced: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the per-group exclusive prefix sum of `value_col` to the output of `assign_range_slices`."""

    def prefix_sum(column: str, partition_cols: Columns, order_cols: Columns) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    slice_sums = sliced.groupBy(key, "slice").agg(F.sum(value_col).alias("_sum"))
    offsets = slice_sums.select(
        key, "slice", prefix_sum("_sum", [key], ["slice"]).alias("_offset")
    )
    running_total = col("_offset") + prefix_sum(value_col, [key, "slice"], order_by)
    return (
        sliced.join(offsets, [key, "slice"])
        .withColumn(output_col, running_total)
        .drop("_offset")
    )
