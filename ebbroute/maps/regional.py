"""Extract a region from the world map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ebbroute.functions.geometry import LOWLANDS, BoundingBox
from ebbroute.maps.elements import (
    ELEMENT_KEY,
    get_current_elements,
    get_latest_versions,
    references,
)
from ebbroute.operators.lookup import filter_by_keys
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.workspace import stage, stage_table, work_folder


def select_region(elements: DataFrame, box: BoundingBox) -> DataFrame:
    """Return (type, id, version, reason) for the current elements in a region's extract.

    The reason is 'inside' for nodes in the box, 'touches' for ways that reference one, 'completes'
    for those ways' other nodes, and 'has_member' for relations with a member in the first two groups.
    """
    is_inside = (expr("type = 'node'") & box.contains()).eqNullSafe(True)
    details = ("version", is_inside.alias("is_inside"), references().alias("links"))
    current_elements = stage_table(
        get_current_elements(elements, None, lit(True), *details)
    )

    def find_parents(element_type: str, children: DataFrame) -> DataFrame:
        parents = current_elements.filter(col("type") == element_type)
        child_refs = parents.selectExpr("id AS owner", "inline(links) AS (type, id)")
        matched_ids = child_refs.join(children, ELEMENT_KEY, "left_semi").selectExpr(
            "owner AS id"
        )
        return parents.join(matched_ids, "id", "left_semi")

    def with_reason(selected: DataFrame, reason: str) -> DataFrame:
        return selected.select("type", "id", "version", lit(reason).alias("reason"))

    inside_nodes = current_elements.filter("is_inside")
    ways = stage(find_parents("way", inside_nodes))
    node_refs = ways.selectExpr("inline(links) AS (type, id)").distinct()
    outside_nodes = current_elements.filter("NOT is_inside").join(
        node_refs, ELEMENT_KEY, "left_semi"
    )
    relations = find_parents("relation", inside_nodes.unionByName(ways))
    return (
        with_reason(inside_nodes, "inside")
        .union(with_reason(ways, "touches"))
        .union(with_reason(outside_nodes, "completes"))
        .union(with_reason(relations, "has_member"))
    )


def regional_map_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    box: BoundingBox = LOWLANDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a region's map with complete ways as `region.orc`, the input of a regional run.

    Returns the selected elements and the reason each was included.
    """
    elements = read_table(spark, data_dir, "map_elements")
    selected = stage(select_region(elements, box))
    region = get_latest_versions(
        filter_by_keys(elements, selected, [*ELEMENT_KEY, "version"])
    )
    path = f"{work_folder(spark, output_dir)}/region.orc"
    overwrite_dataset(region.select(*elements.columns), path, "orc")
    return selected
