"""Shared staging storage, and the size thresholds used to select execution strategies."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS_CONF = "spark.ebbroute.broadcastRows"
BLOCK_ROWS_CONF = "spark.ebbroute.blockRows"

_ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = 16 << 20
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_staged_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of fixed-width rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "1000000"))


def block_rows(spark: SparkSession) -> int:
    """Return the approximate number of rows a task holds in memory for one spatial block."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, "200000"))


def fits_broadcast(staged_df: DataFrame) -> bool:
    """Count a staged DataFrame and return whether it is small enough to broadcast."""
    return staged_df.count() <= max_broadcast_rows(staged_df.sparkSession)


def cpu_bound_parallelism(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound step: the shuffle partitions, at least one per core.

    By default, Spark sizes tasks by input bytes and would run such a step in only one or two.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which survives executor loss.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ebbroute-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if given, otherwise a unique path under the shared directory."""
    return work_dir or f"{shared_folder(spark).rstrip('/')}/ebbroute-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to `stage` for large data and loop state.

    A checkpoint inherits the size estimate of its plan, which every join in a loop multiplies
    until planning stalls. Writing a table resets the estimate to the actual size. `folders` lists
    the partition columns, so filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    staging_dir = work_folder(spark)
    df.write.partitionBy(*folders).parquet(staging_dir)
    staged_df = spark.read.schema(df.schema).parquet(staging_dir)
    _staged_folders[staged_df] = staging_dir
    return staged_df


def discard(*dfs: DataFrame | None) -> None:
    """Delete the files of obsolete DataFrames returned by `stage_table`. Others are ignored."""
    for df in dfs:
        if df is not None and (staging_dir := _staged_folders.pop(df, None)):
            spark = df.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_partition_size(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes and scale shuffle partitions for `num_rows` narrow rows.

    Spark sizes tasks by compressed bytes, but a narrow numeric row needs many times that in a
    sort or a hash table. Settings that already produce smaller partitions are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: min(parse_bytes(spark.conf.get(key)), _BYTES_PER_TASK)
        for key in _PARTITION_SIZE_CONFS
    }
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_rows // _ROWS_PER_TASK
    )
    return session_settings(
        spark, sizes | {"spark.sql.shuffle.partitions": num_partitions}
    )
