"""Streaming jobs that depend only on the map edit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    least,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ebbroute.functions.cells import with_optimizer_barrier
from ebbroute.functions.tags import parse_population
from ebbroute.maps.elements import is_deleted
from ebbroute.maps.places import is_registrable, place_columns
from ebbroute.sources.keyed_table import SHARD_BY_ID, KeyedTable
from ebbroute.streaming.feeds import replay, checkpointed_writer
from ebbroute.workspace import work_folder

_JUMP_SCHEMA = (
    "id bigint, version bigint, old_population int, new_population int, "
    "edited_at timestamp, uid bigint"
)


def place_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table that `follow_places` maintains under `base_dir`."""
    schema = (
        "id bigint, version bigint, name string, place_class string, population int, "
        "lat double, lon double, harbour boolean, edited_at timestamp"
    )
    return KeyedTable(spark, f"{base_dir}/places", schema, ["id"], SHARD_BY_ID)


def follow_places(
    edits: DataFrame, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per node whose latest version is a settlement or a harbour.

    The state tracks every node's highest version, so a late-arriving older version cannot
    restore a deleted row.
    """
    table = place_table(edits.sparkSession, base_dir)
    place = struct("version", *place_columns(), col("timestamp").alias("edited_at"))
    latest = (
        edits.filter("type = 'node'")
        .withColumn("place", when(~is_deleted() & is_registrable(), place))
        .groupBy("id")
        .agg(max_by("place", "version").alias("place"))
    )

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        table.upsert(
            df.select("id", "place.*"), commit=batch_id, delete_if=isnull("version")
        )

    return (
        checkpointed_writer(latest, base_dir, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def stream_place_register(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded edits to maintain a table of edited settlements and harbours."""
    base_dir = f"{work_folder(spark, output_dir)}/place_stream"
    replay(spark, data_dir, "map_edits", base_dir, follow_places)
    return place_table(spark, base_dir).read()


def read_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the population jumps written by `follow_jumps` under `base_dir`."""
    return spark.read.schema(_JUMP_SCHEMA).parquet(f"{base_dir}/jumps")


def follow_jumps(
    edits: DataFrame, base_dir: str, factor: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Append versions whose population grew or shrank at least `factor`-fold from the previous one.

    A stream-stream self-join on (id, version) handles out-of-order versions and distributes a
    frequently edited place across all state partitions.
    """
    nodes = edits.filter(expr("type = 'node'") & ~is_deleted())
    edit = struct(parse_population().alias("population"), "timestamp", "uid").alias(
        "edit"
    )
    # Both sides of the join select the same `edit` struct, so they share a scan and its shuffle.
    # The optimizer barrier makes the filter reuse the parsed population instead of reparsing it.
    populated_versions = (
        with_optimizer_barrier(nodes.select("id", "version", edit))
        .filter("edit.population > 0")
        .dropDuplicates(["id", "version"])
    )
    previous = populated_versions.selectExpr(
        "id", "try_add(version, 1) AS version", "edit.population AS old_population"
    )
    current = populated_versions.selectExpr(
        *("id", "version", "edit.population AS new_population"),
        *("edit.timestamp AS edited_at", "edit.uid"),
    )
    population_cols = ("old_population", "new_population")
    is_jump = (
        greatest(*population_cols) >= least(*population_cols).cast("bigint") * factor
    )
    jumps = previous.join(current, ["id", "version"]).filter(is_jump)
    return (
        checkpointed_writer(jumps, base_dir, interval)
        .format("parquet")
        .start(f"{base_dir}/jumps")
    )


def stream_population_jumps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flag suspicious population changes in the recorded edit feed before they distort a plan."""
    base_dir = f"{work_folder(spark, output_dir)}/jump_stream"
    replay(spark, data_dir, "map_edits", base_dir, follow_jumps)
    return read_jumps(spark, base_dir)
