"""Connected components of links between documents or vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.kernels.graphs import label_components, renumber
from ebbroute.llm.arrays import iter_chunks
from ebbroute.llm.frames import broadcast_if_small, materialise
from ebbroute.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    assign_partition,
    partition_count,
    iter_row_pairs,
    align_batches_to_groups,
)
from ebbroute.workspace import block_rows, discard

# Takes a batch and returns a predicate that tests which row pairs are linked. The predicate may
# omit a link between rows that are transitively connected by its other links.
Linker = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        ids, a, b = renumber(
            *columns_to_numpy(pa.Table.from_batches(batches), "a", "b")
        )
        yield pa.record_batch(
            {"node": ids, "component": ids[label_components(len(ids), a, b)]}
        )


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return materialised (`node`, `component`) rows for the graph with edges (`a`, `b`).

    Each component is labelled with one of its node ids. Every round contracts each node into its
    lowest-hash neighbour, shrinking any graph by a constant fraction (Bögeholz et al., 2020).
    This repeats until the remaining edges fit in one block.
    """
    canonical = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = materialise(canonical.distinct())
    parents = None
    parent_labels = None
    if edges.count() <= block_rows(edges.sparkSession):
        labels = edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    else:
        min_endpoint = least(
            *(struct(xxhash64(lit(depth), e), col(e).alias("id")) for e in "ab")
        )
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        parents = materialise(
            candidates.groupBy("node").agg(F.min("offer")["id"].alias("hook"))
        )
        contracted = edges.join(parents.toDF("a", "new_a"), "a").join(
            parents.toDF("b", "new_b"), "b"
        )
        parent_labels = connected_components(
            contracted.selectExpr("new_a AS a", "new_b AS b"), depth + 1
        )
        labels = parents.join(
            parent_labels.toDF("hook", "component"), "hook", "left"
        ).select("node", coalesce("component", "hook").alias("component"))
    labels = materialise(labels)
    discard(edges, parents, parent_labels)
    return labels


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, defaulting to its own id for isolated nodes."""
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _spanning_edges(tiles: DataFrame, linker: Linker) -> DataFrame:
    """Reduce each tile's links to at most one edge per row, preserving connectivity."""

    def build_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in align_batches_to_groups(
            iter_chunks(batches, "content", 1 << 20), *TILE_KEY
        ):
            ids, node = renumber(rows["node"].to_numpy())
            root = np.arange(len(ids))
            are_linked = linker(rows)
            for a, b in iter_row_pairs(rows, offsets):
                roots_differ = root[node[a]] != root[node[b]]
                a, b = a[roots_differ], b[roots_differ]
                if (linked := are_linked(a, b)).any():
                    endpoints = root[node[a[linked]]], root[node[b[linked]]]
                    root = label_components(len(ids), *endpoints)[root]
            yield pa.record_batch({"a": ids, "b": ids[root]}).filter(ids != ids[root])

    return tiles.mapInArrow(build_forest, "a long, b long")


def link_within_groups(
    members: DataFrame, contents: DataFrame, linker: Linker, capacity: int
) -> DataFrame:
    """Return the connected components (`node`, `component`) of all links within groups.

    `members` must be materialised, with columns `group`, `node`, `load` and `total` (the group's
    total load). `contents` has one row per node for `linker`, with the main payload in `content`.

    Groups over `capacity` are partitioned, and each partition is compared with the first, which
    connects large clusters of duplicates in linear time. A second pass compares nodes outside the
    group's largest component with every member, so no link between components is missed.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        joined = contents.join(broadcast_if_small(assignments), "node")
        return _spanning_edges(replicate_to_tiles(joined, col("open_parts")), linker)

    num_parts = partition_count(col("total"), capacity)
    partition_cols = {
        "parts": num_parts,
        "part": assign_partition(num_parts),
        "open_parts": lit(1),
    }
    first_pass = members.withColumns(partition_cols).select(
        "group", "node", *partition_cols
    )
    components = connected_components(find_edges(first_pass))
    if (oversized := members.filter(col("total") > capacity)).isEmpty():
        return components

    oversized = with_components(oversized, components)
    component_loads = oversized.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    largest_components = materialise(
        component_loads.groupBy("group").agg(
            F.max(struct("load", "component")).alias("core")
        )
    )
    non_core_parts = partition_count(col("total") - col("core.load"), capacity)
    core_parts = partition_count(col("core.load"), capacity)
    in_core = col("component") == col("core.component")
    part = when(in_core, non_core_parts + assign_partition(core_parts)).otherwise(
        assign_partition(non_core_parts)
    )
    partition_cols = {
        "parts": non_core_parts + core_parts,
        "part": part,
        "open_parts": non_core_parts,
    }
    unresolved = oversized.join(broadcast_if_small(largest_components), "group").filter(
        "core.load < total"
    )
    second_pass = materialise(
        unresolved.withColumns(partition_cols).select("group", "node", *partition_cols)
    )
    if not second_pass.isEmpty():
        previous = components
        components = connected_components(find_edges(second_pass).union(components))
        discard(previous)
    discard(largest_components, second_pass)
    return components
