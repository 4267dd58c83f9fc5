"""Output datasets, written through Spark's commit protocol and read only once committed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

COMMIT_MARKER = "_SUCCESS"


class IncompleteDataset(FileNotFoundError):
    """Raised when a dataset is missing or its write was never committed."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a commit marker."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{path}/{COMMIT_MARKER}")
    return file_system.exists(marker_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def content_hash(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows as a hex string."""
    checksum = F.sum(shiftrightunsigned(xxhash64(*df.columns), 1).cast("decimal(28)"))
    return f"{int(df.agg(checksum).first()[0] or 0):x}"


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset, raising `IncompleteDataset` if it has no commit marker."""
    if not is_complete(spark, path):
        raise IncompleteDataset(f"No finished dataset at {path}")
    return spark.read.schema(schema).format(file_format).load(path)


def read_configured_dataset(
    spark: SparkSession, config_key: str, schema: str
) -> DataFrame | None:
    """Read the Parquet dataset at the path set in `config_key`, or return None if it is unset."""
    path = spark.conf.get(config_key, None)
    return read_dataset(spark, path, schema) if path else None


def overwrite_dataset(
    df: DataFrame, path: str, file_format: str = "parquet", folders: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a dataset in a single write and return it as read back from storage.

    `folders` lists the partition columns.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*folders).format(file_format).save(path)
    return read_dataset(df.sparkSession, path, df.schema, file_format).select(
        *df.columns
    )


def overwrite_partitions(df: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*folders).parquet(path)
