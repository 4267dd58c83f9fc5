"""Streaming jobs that consume the elevation update feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import CELL, STANDARD_GRID
from ebbroute.maps.places import read_register
from ebbroute.sources.keyed_table import SHARD_BY_CELL, SHARD_BY_ID, KeyedTable
from ebbroute.streaming.feeds import replay, checkpointed_writer
from ebbroute.terrain.grid import valid_samples
from ebbroute.workspace import fits_broadcast, stage, stage_table, work_folder

_MICROS_PER_DAY = 86_400_000_000


def cell_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the sink table of `follow_cells` under `base_dir`."""
    schema = (
        "cell_row bigint, cell_col bigint, readings bigint, elevation double, "
        "last_surveyed timestamp, flooded boolean"
    )
    return KeyedTable(spark, f"{base_dir}/cells", schema, CELL, SHARD_BY_CELL)


def follow_cells(
    updates: DataFrame,
    base_dir: str,
    sea_level: int = SEA_LEVEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each cell's reading count, mean elevation and last survey time.

    Invalid readings are dropped and the rest are deduplicated by `update_id`.
    """
    table = cell_table(updates.sparkSession, base_dir)
    cell_stats = (
        STANDARD_GRID.assign(valid_samples(updates))
        .dropDuplicates(["update_id"])
        .groupBy(*CELL)
        .agg(
            count("*").alias("readings"),
            avg("elevation").alias("elevation"),
            F.max("surveyed_at").alias("last_surveyed"),
        )
        .withColumn("flooded", col("elevation") <= sea_level)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, commit=batch_id)

    return (
        checkpointed_writer(cell_stats, base_dir, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def stream_cell_elevation(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the recorded elevation feed and incrementally update per-cell statistics."""
    base_dir = f"{work_folder(spark, output_dir)}/cell_stream"
    replay(
        spark,
        data_dir,
        "elevation_updates",
        base_dir,
        partial(follow_cells, sea_level=sea_level),
    )
    return cell_table(spark, base_dir).read()


def warning_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the sink table of `follow_warnings` under `base_dir`."""
    schema = (
        "id bigint, day_start timestamp, safe_city boolean, old_elevation double, "
        "readings bigint, new_elevation double"
    )
    return KeyedTable(
        spark, f"{base_dir}/warnings", schema, ["id", "day_start"], SHARD_BY_ID
    )


def dry_places(register: DataFrame, sea_level: int = SEA_LEVEL) -> DataFrame:
    """Stage the registered places above sea level, with their cell keys, for `follow_warnings`."""
    dry_df = STANDARD_GRID.assign(register.filter(col("elevation") > sea_level))
    return stage_table(
        dry_df.selectExpr(*CELL, "id", "safe_city", "elevation AS old_elevation")
    )


def follow_warnings(
    updates: DataFrame,
    base_dir: str,
    watched: DataFrame,
    sea_level: int = SEA_LEVEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains flood warnings per `watched` place and UTC day.

    A place has a warning when its cell's daily mean elevation is at or below sea level. Late
    readings update the mean for their event date, which can insert or delete a warning.
    """
    table = warning_table(updates.sparkSession, base_dir)
    readings = STANDARD_GRID.assign(valid_samples(updates))
    # Prefilter to keep the state small, but only by broadcast: a shuffle join would send all
    # readings of a skewed cell to one task.
    if fits_broadcast(watched):
        readings = readings.join(broadcast(watched.select(*CELL)), CELL, "left_semi")
    event_micros = unix_micros("surveyed_at")
    daily_stats = (
        readings.dropDuplicates(["update_id"])
        .withColumn(
            "day_start",
            timestamp_micros(event_micros - pmod(event_micros, _MICROS_PER_DAY)),
        )
        .groupBy(*CELL, "day_start")
        .agg(count("*").alias("readings"), avg("elevation").alias("new_elevation"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        place_updates = stage(batch_df).join(watched, CELL)
        table.upsert(
            place_updates, commit=batch_id, delete_if=col("new_elevation") > sea_level
        )

    return (
        checkpointed_writer(daily_stats, base_dir, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def stream_resurvey_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the elevation feed and return daily warnings for dry places resurveyed as flooded."""
    base_dir = f"{work_folder(spark, output_dir)}/warning_stream"
    watched = dry_places(read_register(spark, data_dir, sea_level), sea_level)
    start_query = partial(follow_warnings, watched=watched, sea_level=sea_level)
    replay(spark, data_dir, "elevation_updates", base_dir, start_query)
    return warning_table(spark, base_dir).read()
