"""Map elements and their versions.

An element is keyed by (type, id) and is a node with a position, a way that lists nodes, or a
relation that lists members. An extract can hold several versions of it, and duplicates of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from ebbroute.functions.geometry import has_valid_position
from ebbroute.operators.lookup import join_summary
from ebbroute.operators.ordered import get_latest_rows
from ebbroute.workspace import fits_broadcast, stage

ELEMENT_KEY = ["id", "type"]


def is_deleted() -> Column:
    """Return whether a version deletes its element. A null `visible` counts as not deleted."""
    return expr("visible IS FALSE")


def references() -> Column:
    """Return the (type, id) of each node of a way, or of each member of a relation."""
    return expr(
        "CASE type "
        "WHEN 'way' THEN transform(nds.ref, id -> struct('node' AS type, id)) "
        "WHEN 'relation' THEN transform(members, m -> struct(m.type AS type, m.ref AS id)) END"
    )


def get_latest_versions(elements: DataFrame) -> DataFrame:
    """Return the latest version of every element with all its columns, including deletions."""
    return get_latest_rows(elements, ELEMENT_KEY, ["version"])


def union_edits(elements: DataFrame, edits: DataFrame) -> DataFrame:
    """Union an extract with an edit feed, adding `in_extract` as a tiebreaker for equal versions."""
    edits = edits.select(*elements.columns, lit(False).alias("in_extract"))
    return elements.withColumn("in_extract", lit(True)).unionByName(edits)


def get_current_elements(
    elements: DataFrame,
    element_type: str | None,
    predicate: Column,
    *columns: str | Column,
    rare: bool = False,
) -> DataFrame:
    """Return `id` and `columns` of elements whose latest version is undeleted and matches `predicate`.

    Without an `element_type`, all types are returned, with their `type`. A version that fails
    `predicate` must still supersede older ones, but only its key and version number are shuffled.
    Set `rare` for a highly selective predicate: the keys of elements that ever match are computed
    first and, if they can be broadcast, all other elements are dropped before the shuffle.
    """
    key = ["id"] if element_type else ELEMENT_KEY
    if element_type:
        elements = elements.filter(col("type") == element_type)
    sort_key = (
        struct("version", "in_extract")
        if "in_extract" in elements.columns
        else "version"
    )
    content = when(~is_deleted() & predicate, struct(*columns))
    versions = elements.withColumn("_content", content)
    if rare:
        candidate_keys = stage(
            versions.filter("_content IS NOT NULL").select(*key).distinct()
        )
        if fits_broadcast(candidate_keys):
            versions = versions.join(broadcast(candidate_keys), key, "left_semi")
    latest = versions.groupBy(*key).agg(max_by("_content", sort_key).alias("_content"))
    return latest.filter("_content IS NOT NULL").select(*key, "_content.*")


def node_positions(elements: DataFrame) -> DataFrame:
    """Return (node, lat, lon) for the current nodes with valid coordinates."""
    return get_current_elements(
        elements, "node", has_valid_position(), "lat", "lon"
    ).withColumnRenamed("id", "node")


def with_positions(df: DataFrame, elements: DataFrame) -> DataFrame:
    """Add `lat` and `lon` of each `node`; null if it is missing, deleted or has no valid position."""
    return join_summary(df, node_positions(elements), ["node"])


def explode_way_points(ways: DataFrame, elements: DataFrame) -> DataFrame:
    """Explode each way's `nodes` array into rows with `step`, `node`, `lat` and `lon`.

    A way without nodes yields one row with nulls in these columns.
    """
    way_nodes = ways.select("*", posexplode_outer("nodes").alias("step", "node")).drop(
        "nodes"
    )
    return with_positions(way_nodes, elements)
