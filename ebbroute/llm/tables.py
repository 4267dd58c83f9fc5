"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ebbroute.sources.inputs import table_path


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition if the input files yield too few splits to use at least half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * len(df.inputFiles()) < cores:
        return df
    num_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores) if 2 * num_splits < cores else df


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns from the `documents`, `pages` or `embeddings` table."""
    return repartition_if_needed(
        spark.read.parquet(table_path(data_dir, table)).select(*columns)
    )
