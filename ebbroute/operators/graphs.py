"""Connectivity, shortest paths and reachability on edge tables.

Edges connect nodes `a` and `b`. Spatial edges also have a position, `lat` and `lon`, which is used
to partition them into blocks. Each task processes a whole block, so the number of shuffles depends
on how many blocks a path crosses rather than how many edges it has.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, expr, lit

from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.kernels.graphs import label_components, renumber, propagate_labels
from ebbroute.operators.blocks import (
    build_block_filter,
    group_by_block,
    group_by_key_bucket,
    assign_spatial_blocks,
)
from ebbroute.operators.lookup import filter_by_keys
from ebbroute.workspace import block_rows, discard, stage, stage_table, work_folder

_MESSAGE_SCHEMA = (
    "block int, node bigint, distance double, origin bigint, fresh boolean"
)


class PathMetric(NamedTuple):
    """A path cost: the initial value (`start`) and how edge lengths accumulate (`extend`)."""

    start: float = 0.0
    extend: np.ufunc = np.add
    two_way: bool = True


BOTTLENECK_METRIC = PathMetric(-math.inf, np.maximum)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in `edges`, with the minimum connected node id as `component`.

    Each block contracts its edges into local components. Nodes shared between blocks link those
    components into a much smaller graph, which is solved recursively.
    """

    def contract_block(block: pa.Table) -> pa.Table:
        ids, a, b = renumber(*columns_to_numpy(block, "a", "b"))
        centroid = {
            axis: [block[axis].to_numpy().mean()] * len(ids) for axis in ("lat", "lon")
        }
        return pa.table(
            {"node": ids, "piece": ids[label_components(len(ids), a, b)], **centroid}
        )

    edges, num_blocks = assign_spatial_blocks(
        edges.select("a", "b", "lat", "lon"), "a", "b"
    )
    schema = "node bigint, piece bigint, lat double, lon double"
    local_components = group_by_block(edges, num_blocks).applyInArrow(
        contract_block, schema
    )
    if num_blocks == 1:
        return local_components.select("node", col("piece").alias("component"))
    local_components = stage_table(local_components)
    nodes = local_components.groupBy("node").agg(F.min("piece").alias("piece"))
    return with_component(nodes, local_components).drop("piece")


def with_component(rows: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add `component`, the minimum local component id (`piece`) connected to each row's `piece`.

    `memberships` (node, piece, lat, lon) has at most one row per node and block. Local components
    that share a node are connected.
    """
    min_component = F.min("piece").over(Window.partitionBy("node"))
    edges = memberships.select(
        col("piece").alias("a"), min_component.alias("b"), "lat", "lon"
    )
    position_aggs = (F.min("lat").alias("lat"), F.min("lon").alias("lon"))
    merged = connected_components(
        edges.filter("a != b").groupBy("a", "b").agg(*position_aggs)
    )
    joined = rows.join(merged.withColumnRenamed("node", "piece"), "piece", "left")
    return joined.withColumn("component", coalesce("component", "piece"))


def nearest_origins(
    edges: DataFrame,
    origins: DataFrame,
    wanted: DataFrame | None,
    metric: PathMetric = PathMetric(),
) -> DataFrame:
    """Compute multi-source shortest paths to the `wanted` nodes, over edges weighted by `length`.

    `origins` maps each `origin` id to its `node`. Returns (node, distance, origin) for each
    reachable target, breaking ties by lowest origin. If `wanted` is None, all nodes are targets.

    Boundary nodes are origins, explicit targets and nodes shared between blocks. When a block
    improves a boundary node's label, it sends a message to every block containing that node. Each
    superstep reads only the partitions of blocks with new messages, and writes only improved
    labels. If `wanted` is None, targets are not added as boundary nodes; instead, a final pass
    labels all nodes from the converged boundary labels.
    """
    spark = edges.sparkSession
    edges, num_blocks = assign_spatial_blocks(
        edges.select("a", "b", "length", "lat", "lon"), "a", "b"
    )
    targets = origins.limit(0) if wanted is None else wanted
    endpoints = (
        origins.unionByName(targets.select("node", lit(True).alias("wanted")), True)
        .groupBy("node")
        .agg(
            F.min("origin").alias("origin"), F.max("wanted").isNotNull().alias("wanted")
        )
    )
    memberships = edges.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    # Use a window: hash aggregation holds only a few lists before it falls back to sorting.
    boundary_nodes = stage(
        memberships.withColumn(
            "holders", collect_list("block").over(Window.partitionBy("node"))
        )
        .join(endpoints, "node", "left")
        .filter("size(holders) > 1 OR wanted IS NOT NULL")
    )
    # Use empty arrays, because long runs of null arrays are very slow to convert to Arrow.
    edge_rows = edges.drop("lat", "lon").withColumn(
        "holders", array().cast("array<int>")
    )
    graph = edge_rows.unionByName(
        boundary_nodes.select("block", "node", "holders"), True
    )
    graph = stage_table(graph.repartitionById(num_blocks, "block"), folders=["block"])

    seeds = boundary_nodes.filter("origin IS NOT NULL").withColumn(
        "distance", lit(metric.start)
    )
    new_messages = seeds.selectExpr(
        "block", "node", "distance", "origin", "true AS fresh"
    )
    message_dir = work_folder(spark)
    reader = spark.read.schema(_MESSAGE_SCHEMA).options(recursiveFileLookup=True)
    for superstep in count():
        new_messages.sortWithinPartitions("block").write.parquet(
            latest_path := f"{message_dir}/pass-{superstep}"
        )
        messages = reader.parquet(message_dir)
        if (
            is_active := build_block_filter(reader.parquet(latest_path), "fresh")
        ) is None:
            break
        if wanted is None and num_blocks == 1:
            break
        new_messages = _search_blocks(
            graph.filter(is_active), messages.filter(is_active), num_blocks, metric
        )
    if wanted is None:
        labels = _search_blocks(graph, messages, num_blocks, metric, settled=True)
        labels = stage_table(labels.select("node", "distance", "origin"))
        discard(graph)
        return labels
    discard(graph)
    labels = messages.join(
        boundary_nodes.filter("wanted"), "node", "left_semi"
    ).groupBy("node")
    return labels.agg(expr("min(struct(distance, origin)) AS best")).select(
        "node", "best.*"
    )


def _search_blocks(
    graph: DataFrame,
    messages: DataFrame,
    num_blocks: int,
    metric: PathMetric,
    settled: bool = False,
) -> DataFrame:
    """Process each block's incoming messages and return its outgoing messages.

    Messages from a block to itself are not marked `fresh`. If the boundary labels have converged
    (`settled`), return the label of every reached node instead, emitted by its lowest block.
    """

    def search_block(rows: pa.Table, inbox: pa.Table) -> pa.Table:
        edges, boundary_nodes = (
            rows.filter(rows[name].is_valid()) for name in ("a", "node")
        )
        ids, a, b, boundary_idx, inbox_idx = renumber(
            *columns_to_numpy(edges, "a", "b"),
            *columns_to_numpy(boundary_nodes, "node"),
            *columns_to_numpy(inbox, "node"),
        )
        distance, origin, is_new = columns_to_numpy(
            inbox, "distance", "origin", "fresh"
        )
        origins, rank = renumber(origin)
        best_processed, best_received = np.full((2, len(ids)), complex(np.inf))
        np.minimum.at(
            best_processed, inbox_idx[~is_new], (distance + 1j * rank)[~is_new]
        )
        np.minimum.at(best_received, inbox_idx, distance + 1j * rank)
        length = edges["length"].to_numpy()
        if metric.two_way:
            a, b, length = np.append(a, b), np.append(b, a), np.tile(length, 2)
        # Propagate old labels too, so that new labels do not traverse the whole block.
        labels = propagate_labels(
            best_received, best_received.real < np.inf, (a, b, length), metric.extend
        )

        node_blocks = boundary_nodes["holders"].combine_chunks()
        dest_block = node_blocks.flatten().to_numpy()
        row_idx = node_blocks.value_parent_indices().to_numpy()
        current_block = rows["block"][0].as_py()
        node_idx = boundary_idx[row_idx]
        is_remote = dest_block != current_block
        if settled:
            labels[node_idx[dest_block < current_block]] = np.inf
            reached = np.flatnonzero(labels.real < np.inf)
            out_labels = labels[reached]
            fresh_flags = np.zeros(len(reached), bool)
            columns = (
                np.full(len(reached), current_block, np.int32),
                ids[reached],
                out_labels.real,
            )
            return pa.table(
                [*columns, origins[out_labels.imag.astype(int)], fresh_flags],
                message_columns,
            )
        is_improved = labels[node_idx] < np.where(
            is_remote, best_received[node_idx], best_processed[node_idx]
        )
        out_labels = labels[node_idx[is_improved]]
        columns = (
            dest_block[is_improved],
            boundary_nodes["node"].take(row_idx[is_improved]),
            out_labels.real,
        )
        return pa.table(
            [*columns, origins[out_labels.imag.astype(int)], is_remote[is_improved]],
            message_columns,
        )

    message_columns = messages.columns
    message_groups = group_by_block(
        messages.withColumnRenamed("block", "addressee"), num_blocks, "addressee"
    )
    return (
        group_by_block(graph, num_blocks)
        .cogroup(message_groups)
        .applyInArrow(search_block, _MESSAGE_SCHEMA)
    )


def shortest_path_forest(
    edges: DataFrame, origins: DataFrame, tree: str | None = None
) -> DataFrame:
    """Return the parent (`up`) of each `node` on the shortest path to its nearest origin.

    Ties are broken by fewest hops, then by lowest parent id. One search finds the edges on any
    shortest path, and a second counts hops along those edges. The second search takes a single
    pass for all origins whose paths fit in a block. If `tree` is given, a column of that name holds
    the origin for those trees, and null for the others.
    """
    labels = nearest_origins(edges, origins, None)
    both_directions_sql = (
        "inline(array(struct(a, b, at_a AS tail, at_b AS head), "
        "struct(b AS a, a AS b, at_b AS tail, at_a AS head)))"
    )
    path_edges = stage_table(
        edges.join(
            labels.selectExpr("node AS a", "struct(distance, origin) AS at_a"), "a"
        )
        .join(labels.selectExpr("node AS b", "struct(distance, origin) AS at_b"), "b")
        .selectExpr(both_directions_sql, "length", "lat", "lon")
        .filter("tail.distance + length = head.distance")
        .selectExpr(
            "a", "b", "lat", "lon", "tail.origin AS origin", "head.origin AS onward"
        )
        .withColumn("nearest", F.min("origin").over(Window.partitionBy("b")))
        .filter("origin = nearest")
        .drop("nearest")
    )
    # When rounding makes two distances equal, paths can cross from one origin's tree into another.
    linked_origins = path_edges.filter("origin != onward").selectExpr(
        "explode(array(origin, onward))"
    )
    edge_counts = path_edges.groupBy("origin").count()
    large_origins = edge_counts.filter(
        col("count") > block_rows(edges.sparkSession)
    ).select("origin")
    multi_block_origins = stage_table(large_origins.union(linked_origins).distinct())

    roots = labels.filter("distance = 0").join(
        origins.select("node"), "node", "left_semi"
    )
    single_block_rows = (
        path_edges.select("a", "b", "origin")
        .unionByName(roots.selectExpr("node AS a", "origin"), allowMissingColumns=True)
        .join(multi_block_origins, "origin", "left_anti")
    )
    buckets = group_by_key_bucket(single_block_rows, "origin", path_edges.count())
    forest = buckets.applyInArrow(
        _parents_in_block, "node bigint, up bigint, origin bigint"
    )
    if not multi_block_origins.isEmpty():
        multi_block_parents = _parents_across_blocks(
            filter_by_keys(path_edges, multi_block_origins, ["origin"]), origins
        )
        forest = forest.unionByName(multi_block_parents, allowMissingColumns=True)
    return forest.withColumnRenamed("origin", tree) if tree else forest.drop("origin")


def _parents_in_block(rows: pa.Table) -> pa.Table:
    """Select each node's parent by fewest hops from a root. Rows with a null `b` mark roots."""
    edges = rows.filter(rows["b"].is_valid())
    roots = rows.filter(rows["b"].is_null())
    ids, a, b, root_idx = renumber(
        *columns_to_numpy(edges, "a", "b"), *columns_to_numpy(roots, "a")
    )
    hops = np.full(len(ids), np.inf)
    hops[root_idx] = 0
    hops = propagate_labels(hops, hops == 0, (a, b, np.ones(len(a))), np.add)
    order = np.lexsort((a, hops[a], b))
    best_idx = order[np.unique(b[order], return_index=True)[1]]
    best_idx = best_idx[np.isfinite(hops[a[best_idx]]) & (hops[b[best_idx]] > 0)]
    return (
        edges.select(["b", "a", "origin"])
        .take(best_idx)
        .rename_columns(["node", "up", "origin"])
    )


def _parents_across_blocks(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Select parents as in `_parents_in_block`, for paths that may span multiple blocks."""
    edges = edges.selectExpr("a", "b", "1D AS length", "lat", "lon")
    hops = nearest_origins(edges, origins, None, PathMetric(two_way=False))
    return (
        edges.join(hops.selectExpr("node AS a", "distance"), "a")
        .groupBy(col("b").alias("node"))
        .agg(expr("min(struct(distance, a)).a AS up"))
        .join(origins, "node", "left_anti")
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs (a, b) with a non-empty directed path from a to b. Cycles are allowed.

    Each iteration doubles the maximum path length. Only pairs at exactly that length are extended,
    so a long chain or cycle yields each pair once, not once per intermediate node (Ioannidis, 1986).
    """
    closure = new_pairs = stage_table(
        edges.selectExpr("a", "b", "1L AS steps").distinct()
    )
    max_hops = 1
    while not (frontier := new_pairs.filter(col("steps") == max_hops)).isEmpty():
        extended = (
            frontier.selectExpr("a", "b AS via")
            .join(closure.withColumnRenamed("a", "via"), "via")
            .groupBy("a", "b")
            .agg((F.min("steps") + max_hops).alias("steps"))
        )
        new_pairs = stage_table(extended.join(closure, ["a", "b"], "left_anti"))
        closure = closure.unionByName(new_pairs)
        max_hops = 2 * max_hops
    return closure.drop("steps")
