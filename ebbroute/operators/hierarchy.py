"""Aggregations over hierarchies that may contain cycles and nodes with multiple parents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, isnotnull, isnull, lit

from ebbroute.kernels.columns import columns_to_numpy
from ebbroute.kernels.graphs import renumber, subtree_sums
from ebbroute.operators.blocks import group_by_key_bucket
from ebbroute.operators.graphs import transitive_closure
from ebbroute.workspace import discard, stage_table


def _find_cycle_min_nodes(parents: DataFrame) -> DataFrame:
    """Return the minimum `node` of each cycle in the parent pointers (`node` to `up`).

    Uses pointer doubling, tracking the minimum node on each path and dropping paths that run past
    a root. At convergence, every remaining path ends on a cycle that it has fully traversed.
    """
    paths = stage_table(parents.selectExpr("node", "up", "node AS lowest"))
    path_count, changed = paths.count(), True
    while path_count and changed:
        next_paths = paths.selectExpr("node AS up", "up AS further", "lowest AS beyond")
        doubled = paths.join(next_paths, "up").selectExpr(
            "node",
            "further AS up",
            "least(lowest, beyond) AS lowest",
            "beyond < lowest AS fell",
        )
        previous_paths = paths
        paths = stage_table(doubled)
        discard(previous_paths)
        new_count, min_decreased = paths.agg(count("*"), bool_or("fell")).first()
        path_count, changed = new_count, min_decreased or new_count < path_count
    cycle_nodes = paths.selectExpr("up AS node")
    return paths.join(cycle_nodes, "node", "left_semi").selectExpr("lowest AS node")


def reachable_totals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `node`, sum the other columns over itself and all nodes reachable from it.

    `edges` are directed from `a` to `b`, and a node reachable by multiple paths is counted once.
    Single-parent nodes form trees, which are aggregated in O(log depth) iterations. Only roots that
    have multiple parents or close a cycle are tracked individually, as hubs.
    """
    value_columns = [name for name in nodes.columns if name != "node"]
    sum_exprs = [F.sum(name).alias(name) for name in value_columns]
    edges = stage_table(edges.filter("a != b").distinct())
    in_degrees = edges.groupBy("b").agg(
        F.min("a").alias("up"), count("a").alias("parents")
    )
    single_parent = stage_table(
        in_degrees.filter("parents = 1").selectExpr("b AS node", "up")
    )
    jumps = stage_table(
        single_parent.join(
            _find_cycle_min_nodes(single_parent), "node", "left_anti"
        ).selectExpr("*", "true AS full")
    )
    non_tree_edges = edges.join(jumps.selectExpr("node AS b"), "b", "left_anti")
    totals = stage_table(
        nodes.unionByName(non_tree_edges.selectExpr("a AS node", "b AS hub"), True)
    )
    discard(edges, single_parent)

    # After k iterations, a `full` jump spans 2 ** k levels; any other ends early at the root.
    while not (full_jumps := jumps.filter("full").drop("full")).isEmpty():
        propagated = (
            totals.join(full_jumps, "node").drop("node").withColumnRenamed("up", "node")
        )
        next_jumps = jumps.selectExpr("node AS up", "up AS further", "full AS also")
        doubled = jumps.join(next_jumps, "up", "left").selectExpr(
            "node", "coalesce(further, up) AS up", "also IS TRUE AS full"
        )
        stale_tables = totals, jumps
        totals = stage_table(
            totals.unionByName(propagated).groupBy("node", "hub").agg(*sum_exprs)
        )
        jumps = stage_table(doubled)
        discard(*stale_tables)

    subtotals = totals.filter("hub IS NULL").drop("hub")
    hub_edges = totals.filter("hub IS NOT NULL").selectExpr("node AS a", "hub AS b")
    hub_closure = transitive_closure(
        hub_edges.join(hub_edges.selectExpr("b AS a"), "a", "left_semi")
    )
    indirect_hubs = (
        hub_edges.toDF("node", "a").join(hub_closure, "a").select("node", "b")
    )
    reachable_hubs = hub_edges.union(indirect_hubs).toDF("node", "hub").distinct()

    # Avoid double counting: if a node reaches its own root, the root's subtotal includes its own.
    roots = (
        jumps.select("node", "up")
        .union(subtotals.select("node", "node"))
        .toDF("node", "hub")
    )
    cycle_nodes = reachable_hubs.join(roots, ["node", "hub"], "left_semi")
    hub_totals = reachable_hubs.join(
        subtotals.withColumnRenamed("node", "hub"), "hub"
    ).drop("hub")
    return (
        subtotals.join(cycle_nodes, "node", "left_anti")
        .unionByName(hub_totals)
        .groupBy("node")
        .agg(*sum_exprs)
    )


def _sum_branch_loads(loads: DataFrame, parents: DataFrame, tree: str) -> DataFrame:
    """Return the totals of each child subtree that has rows in `loads`, keyed by its parent node.

    Each tree must fit in a single block.
    """
    value_columns = [name for name in loads.columns if name != "node"]

    def aggregate_block(trees: pa.Table) -> pa.Table:
        ids, node_idx, parent_idx = renumber(*columns_to_numpy(trees, "node", "up"))

        def sum_subtrees(name: str) -> np.ndarray:
            row_values = trees[name].fill_null(0).to_numpy()
            node_values = np.zeros(len(ids), row_values.dtype)
            node_values[node_idx] = row_values
            return subtree_sums(node_values, node_idx, parent_idx)[node_idx]

        branch_totals = pa.table(
            {
                "node": trees["up"],
                **{name: sum_subtrees(name) for name in value_columns},
            }
        )
        return branch_totals.filter(sum_subtrees("_loads") > 0)

    with_loads = parents.join(loads.withColumn("_loads", lit(1)), "node", "left")
    return group_by_key_bucket(with_loads, tree, parents.count()).applyInArrow(
        aggregate_block, loads.schema
    )


def subtree_totals(
    loads: DataFrame, parents: DataFrame, tree: str | None = None
) -> DataFrame:
    """Sum the value columns of `loads` over each node's subtree, omitting subtrees with no loads.

    `parents` must be a forest that maps each `node` to its parent, `up`. Uses pointer doubling.
    The optional `tree` column identifies trees that fit in a block, which are summed in one pass.
    """
    sum_exprs = [F.sum(name).alias(name) for name in loads.columns if name != "node"]
    totals = stage_table(loads.groupBy("node").agg(*sum_exprs))
    if tree:
        node_totals = totals
        propagated = _sum_branch_loads(totals, parents.filter(isnotnull(tree)), tree)
        totals = stage_table(
            node_totals.unionByName(propagated).groupBy("node").agg(*sum_exprs)
        )
        parents = parents.filter(isnull(tree))
        discard(node_totals)
    jumps = parents.select("node", "up")
    while not jumps.isEmpty():
        propagated = (
            totals.join(jumps, "node").drop("node").withColumnRenamed("up", "node")
        )
        doubled = jumps.join(jumps.toDF("up", "further"), "up").selectExpr(
            "node", "further AS up"
        )
        stale_tables = totals, jumps
        totals = stage_table(
            totals.unionByName(propagated).groupBy("node").agg(*sum_exprs)
        )
        jumps = stage_table(doubled)
        discard(*stale_tables)
    return totals
