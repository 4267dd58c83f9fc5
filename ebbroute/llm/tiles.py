"""All-pairs comparison within groups that may be too large for a single task.

Each group is hash-partitioned into parts of bounded size. A tile compares either one part with
itself or two parts with each other, so every pair of members is compared in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    iter_slices_by_size,
    concat_ranges,
    find_run_offsets,
)

TILE_KEY = ("group", "low", "high")

_PAIRS_PER_BATCH = 1 << 15


def partition_count(total_size: Column, capacity: int) -> Column:
    """Return the number of parts of size `capacity` needed to hold `total_size`."""
    return ceil(total_size / capacity).cast("int")


def assign_partition(num_parts: Column) -> Column:
    """Assign each row to a part by hashing its `node`."""
    return pmod(xxhash64("node"), num_parts).cast("int")


def replicate_to_tiles(members: DataFrame, active_parts: Column) -> DataFrame:
    """Replicate each member to its tiles, then repartition by tile and sort within partitions.

    `members` needs `group`, `part` and `parts` (the group's part count). Only the first
    `active_parts` are compared with all parts; comparisons among the remaining parts are skipped.
    """
    num_tiles = when(col("part") < active_parts, col("parts")).otherwise(active_parts)
    return (
        members.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("other", "parts")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "part")
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups with group offsets, from input sorted by integer `key_cols`."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_offsets(
            *(rows[name].fill_null(0).to_numpy() for name in key_cols)
        )
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending = rows[offsets[-2] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def second_part_offsets(tiles: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Return the start row of each tile's higher part, or its first row if it has only one part."""
    low_offsets = sizes_to_offsets(tiles["part"].to_numpy() < tiles["high"].to_numpy())
    return offsets[:-1] + np.diff(low_offsets[offsets])


def iter_row_pairs(
    tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within complete tiles, in batches of bounded size."""
    rows = np.arange(len(tiles))
    sizes = np.diff(offsets)
    right_starts = np.maximum(
        rows + 1, np.repeat(second_part_offsets(tiles, offsets), sizes)
    )
    in_low_part = tiles["part"].to_numpy() == tiles["low"].to_numpy()
    counts = (np.repeat(offsets[1:], sizes) - right_starts) * in_low_part
    for chunk in iter_slices_by_size(counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            right_starts[chunk], counts[chunk]
        )
