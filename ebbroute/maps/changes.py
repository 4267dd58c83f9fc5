"""Incremental updates to a stored map, and the version history of its settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from ebbroute.defaults import SETTLEMENT_CLASSES
from ebbroute.functions.tags import parse_population, tag
from ebbroute.maps.elements import (
    ELEMENT_KEY,
    is_deleted,
    get_latest_versions,
    union_edits,
)
from ebbroute.operators.lookup import look_up, filter_by_keys, prefilter_by_keys
from ebbroute.operators.ordered import assign_range_slices, get_latest_rows, with_lead
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import MAP_ELEMENTS_SCHEMA, read_table
from ebbroute.sources.keyed_table import SHARD_BY_ID, KeyedTable
from ebbroute.workspace import (
    discard,
    session_settings,
    stage,
    stage_table,
    work_folder,
)


def map_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the map table, which holds each element's latest version, with deletes as tombstones."""
    return KeyedTable(spark, path, MAP_ELEMENTS_SCHEMA, ELEMENT_KEY, SHARD_BY_ID)


def store_extract(table: KeyedTable, elements: DataFrame) -> None:
    """Create the table from the latest version of each element, unless it already exists.

    Duplicates are detected from the key columns alone. Elements with a unique key need no version
    comparison and are written directly to their shard.
    """
    if table.last_commit() is not None:
        return
    key_counts = elements.groupBy(*ELEMENT_KEY).count()
    # Keys compress so well that coalescing partitions by size would give each task too many rows.
    with session_settings(
        table.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicate_keys = stage_table(
            key_counts.filter("count > 1").select(*ELEMENT_KEY)
        )
    unique_rows = prefilter_by_keys(elements, duplicate_keys, ELEMENT_KEY, invert=True)
    deduplicated = get_latest_versions(
        prefilter_by_keys(elements, duplicate_keys, ELEMENT_KEY)
    )
    table.create_if_missing(unique_rows.unionByName(deduplicated))
    discard(duplicate_keys)


def merge_edits(table: KeyedTable, edits: DataFrame) -> None:
    """Upsert the edits that are newer than the stored version.

    The merge is idempotent and does not depend on how the edits are batched or ordered.
    """
    stored = table.read(near=edits).selectExpr(
        *ELEMENT_KEY, "version AS stored_version"
    )
    joined = look_up(get_latest_versions(edits), stored, ELEMENT_KEY)
    table.upsert(joined.filter("stored_version IS NULL OR version > stored_version"))


def merge_outcomes(table: KeyedTable, base_commit: int) -> DataFrame:
    """Label each stored element as kept, replaced or inserted since `base_commit`.

    Only elements that may have been written since that commit are shuffled for the comparison.
    """
    details = struct(
        "version",
        "lat",
        "lon",
        tag("name").alias("name"),
        is_deleted().alias("deleted"),
    )
    has_key = expr("id IS NOT NULL AND type IS NOT NULL")
    old = (
        table.read(as_of=base_commit)
        .filter(has_key)
        .select(*ELEMENT_KEY, details.alias("old"))
    )
    new = (
        table.read(since=base_commit)
        .filter(has_key)
        .select(*ELEMENT_KEY, details.alias("new"))
    )
    new = stage_table(new)
    # A row with a null key column matches no earlier row, so it always counts as inserted.
    null_key_rows = (
        table.read().filter(~has_key).select(*ELEMENT_KEY, details.alias("new"))
    )
    comparison = (
        prefilter_by_keys(old, new, ELEMENT_KEY)
        .join(new, ELEMENT_KEY, "full")
        .unionByName(
            prefilter_by_keys(old, new, ELEMENT_KEY, invert=True),
            allowMissingColumns=True,
        )
        .unionByName(null_key_rows, allowMissingColumns=True)
        .withColumn("now", coalesce("new", "old"))
    )
    outcome = (
        when(isnull("old.version"), "inserted")
        .when(expr("now.version = old.version"), "kept")
        .otherwise("replaced")
    )
    return comparison.select("type", "id", "now.*", outcome.alias("outcome"))


def map_snapshot_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the edit feed into the stored map, and report each element's outcome.

    The extract is loaded first unless `output_dir` already holds it. Outcomes are relative to the
    snapshot before this feed, even when the same feed is merged again.
    """
    table = map_table(spark, f"{work_folder(spark, output_dir)}/map")
    store_extract(table, read_table(spark, data_dir, "map_elements"))
    edits = read_table(spark, data_dir, "map_edits")
    base_commit = table.commit_before(edits.select(*ELEMENT_KEY, "version"))
    merge_edits(table, edits)
    return merge_outcomes(table, base_commit)


def settlement_history(elements: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the SCD Type 2 version history of every node that was ever a settlement."""

    def filter_to_settlements(versions: DataFrame) -> DataFrame:
        settlement_ids = stage(versions.filter("is_settlement").select("id").distinct())
        return filter_by_keys(versions, settlement_ids, ["id"])

    details = [
        tag("name").alias("name"),
        parse_population().alias("population"),
        is_deleted().alias("deleted"),
        col("timestamp").alias("valid_from"),
        tag("place").isin(*SETTLEMENT_CLASSES).alias("is_settlement"),
    ]
    nodes = union_edits(elements, edits).filter("type = 'node'")
    # Filter twice: first to reduce the shuffle, then because edits that lose a tie must not count.
    candidates = filter_to_settlements(
        nodes.select("id", "version", "in_extract", *details)
    )
    deduplicated = get_latest_rows(candidates, ["id", "version"], ["in_extract"])
    versions = assign_range_slices(deduplicated, "id", ["version"])
    return with_lead(
        filter_to_settlements(versions), "id", "version", "valid_from", "next"
    ).selectExpr(
        *("id", "version", "name", "population", "deleted", "valid_from"),
        "next.valid_from AS valid_to",
        "next IS NULL AS is_latest",
    )


def place_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each settlement's history, so that the inputs of a past plan can be traced."""
    history = settlement_history(
        read_table(spark, data_dir, "map_elements"),
        read_table(spark, data_dir, "map_edits"),
    )
    return overwrite_dataset(
        history, f"{work_folder(spark, output_dir)}/place_history.parquet"
    )
