"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbroute.llm.arrays import CHUNK_BYTES, iter_chunks
from ebbroute.workspace import max_broadcast_rows, session_settings, stage_table

MAX_ID = 2**63 - 1

_ROW_BYTES = 64

_STAGING_CONF = {
    # Text lengths vary too much for a row limit to bound a batch's memory usage.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task batches its rows differently, rerun all consumers of its first attempt.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, _STAGING_CONF):
        return stage_table(df)


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add unique row ids and materialise the result so that retries cannot change them."""
    return materialise(df.withColumn(name, monotonically_increasing_id()))


def broadcast_if_small(
    staged_df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a staged DataFrame if its measured size is within the limit.

    Variable-width rows require `variable_bytes`. Larger DataFrames fall back to a shuffle join,
    where Spark splits skewed join keys.
    """
    if variable_bytes is None:
        size = staged_df.count()
    else:
        size = staged_df.agg(F.sum(1 + variable_bytes / _ROW_BYTES)).first()[0] or 0
    return (
        broadcast(staged_df)
        if size <= max_broadcast_rows(staged_df.sparkSession)
        else staged_df
    )


def id_sort_key(name: str) -> Column:
    """Cast an id column to a long sort key that orders nulls last."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def fingerprint(*columns: str | Column) -> Column:
    """Return a non-null 128-bit hash to use as a compact grouping or join key for wide values."""
    return array(xxhash64(*columns), xxhash64(lit(1), *columns))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_batch_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    make_batch_fn: Callable[[], Callable[..., Sequence[pa.Array]]],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, replacing existing columns of the same name.

    Each non-empty task calls `make_batch_fn` once. The resulting function receives `input_cols` as
    Arrow arrays and returns one array per output column. Batches are split so that each chunk of
    the first input column is about `chunk_size` in size.
    """
    added_schema = StructType.fromDDL(output_ddl)
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    added_index_by_name = {
        name: len(column_names) + i for i, name in enumerate(added_schema.names)
    }
    projection = [
        added_index_by_name.get(name, i) for i, name in enumerate(column_names)
    ]
    projection = list(dict.fromkeys([*projection, *added_index_by_name.values()]))

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for chunk in iter_chunks(batches, input_indices[0], chunk_size):
            batch_fn = batch_fn or make_batch_fn()
            columns = [*chunk.columns, *batch_fn(*map(chunk.column, input_indices))]
            yield pa.record_batch({f"c{i}": columns[i] for i in projection})

    fields = [*df.schema.fields, *added_schema.fields]
    schema = StructType()
    for i in projection:
        schema.add(f"c{i}", fields[i].dataType)
    positional_df = df.toDF(*(f"c{i}" for i in range(len(column_names))))
    return positional_df.mapInArrow(add_columns, schema).toDF(
        *(fields[i].name for i in projection)
    )
