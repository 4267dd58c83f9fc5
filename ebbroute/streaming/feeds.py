"""Parquet file stream sources for live feeds and replays of recorded feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbroute.sources.datasets import is_complete
from ebbroute.sources.inputs import SCHEMAS, read_table

DEFAULT_REPLAY_BATCHES = 3


def read_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Stream the files arriving in `input_dir`, using the schema of the table named `feed`."""
    return spark.readStream.schema(SCHEMAS[feed]).parquet(
        input_dir, recursiveFileLookup=True
    )


def checkpointed_writer(
    df: DataFrame, base_dir: str, interval: str | None = None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under `base_dir`.

    By default the query processes all available data and stops. With a trigger `interval` such as
    '1 minute', it keeps polling.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{base_dir}/progress").trigger(
        **trigger
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    base_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Backfill from a recorded feed in batches that cover equal `published_at` ranges.

    After each batch is written, `start_query(stream, base_dir)` runs until it has caught up.
    Each batch has a deterministic path in the input directory, so a rerun skips completed batches.
    """
    feed_df = read_table(spark, data_dir, feed)
    input_dir = f"{base_dir}/inbox"
    published_ts = zeroifnull(unix_micros("published_at"))
    stats = feed_df.agg(count("*"), F.min(published_ts), F.max(published_ts)).first()
    row_count, min_ts, max_ts = (value or 0 for value in stats)
    batch_id_col = floor(
        (published_ts - min_ts) / ((max_ts - min_ts) // num_batches + 1)
    )
    for batch_id in range(num_batches):
        path = f"{input_dir}/{min_ts}-{max_ts}-{row_count}-{batch_id}"
        if is_new := not is_complete(spark, path):
            feed_df.filter(batch_id_col == batch_id).write.mode("overwrite").parquet(
                path
            )
        if is_new or batch_id == num_batches - 1:
            start_query(read_feed(spark, input_dir, feed), base_dir).awaitTermination()
