"""Graph algorithms on the edges of one block. Nodes are numbered from 0 to `num_nodes` - 1."""

from __future__ import annotations

import numpy as np


def _find_roots(parent: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def renumber(*id_columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct ids, followed by each column encoded as indices into them."""
    ids, indices = np.unique(np.concatenate(id_columns), return_inverse=True)
    return [
        ids,
        *np.split(indices, np.cumsum([len(column) for column in id_columns])[:-1]),
    ]


def lattice_edges(
    ids: np.ndarray, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs into sorted `ids` whose values differ by one of `offsets`."""
    src = np.tile(np.arange(len(ids)), len(offsets))
    target_ids = np.add.outer(offsets, ids).ravel()
    dst = np.minimum(np.searchsorted(ids, target_ids), len(ids) - 1)
    return src[ids[dst] == target_ids], dst[ids[dst] == target_ids]


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = _find_roots(root)
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def subtree_sums(
    values: np.ndarray, node: np.ndarray, parent: np.ndarray
) -> np.ndarray:
    """Sum `values` over each node and its descendants, in a forest of (`node`, `parent`) edges."""
    sums = values.copy()
    ancestor = np.full(len(values), -1)
    ancestor[node] = parent
    while len(node):
        np.add.at(sums, ancestor[node], sums[node])
        ancestor[node] = ancestor[ancestor[node]]
        node = node[ancestor[node] >= 0]
    return sums


def contract_lowest_edges(
    is_terminal: np.ndarray, a: np.ndarray, b: np.ndarray, height: np.ndarray
) -> tuple:
    """Repeatedly merge each non-terminal node into a neighbour by contracting its lowest edge.

    Preserves the minimax path height between any two terminals. Returns each node's outlet (the
    node it was merged into), the maximum edge height on its path there, and the remaining edges.
    """
    nodes = np.arange(len(is_terminal))
    order = np.argsort(height, kind="stable")
    a, b, height = a[order], b[order], height[order]
    outlet = nodes
    max_height = np.full(len(is_terminal), -np.inf)
    while True:
        a, b, height = a[a != b], b[a != b], height[a != b]
        min_edge = np.full(len(is_terminal), len(a))
        for endpoint in (a, b):
            np.minimum.at(min_edge, endpoint, np.arange(len(a)))
        to_merge = np.flatnonzero((min_edge < len(a)) & ~is_terminal)
        if not len(to_merge):
            break
        parent = nodes.copy()
        merge_height = np.full(len(is_terminal), -np.inf)
        parent[to_merge] = a[min_edge[to_merge]] + b[min_edge[to_merge]] - to_merge
        merge_height[to_merge] = height[min_edge[to_merge]]
        parent = _find_roots(
            np.where((parent[parent] == nodes) & (nodes < parent), nodes, parent)
        )
        outlet, max_height = parent[outlet], np.maximum(
            max_height, merge_height[outlet]
        )
        a, b = parent[a], parent[b]
    _, first = np.unique(
        np.minimum(a, b) * len(is_terminal) + np.maximum(a, b), return_index=True
    )
    return outlet, max_height, (a[first], b[first], height[first])


def propagate_labels(
    labels: np.ndarray,
    is_source: np.ndarray,
    arcs: tuple[np.ndarray, ...],
    combine: np.ufunc,
) -> np.ndarray:
    """Propagate labels from the source nodes along directed `arcs` and return each node's minimum.

    `arcs` is (tails, heads, lengths), and `combine` extends a path's distance by an arc length.
    Labels encode (distance, origin) as complex numbers, which NumPy orders lexicographically.
    Each iteration relaxes the outgoing arcs of all nodes whose label has just decreased.
    """
    tails, heads, lengths = arcs
    order = np.argsort(tails)
    degrees = np.bincount(tails, minlength=len(labels))
    heads, lengths = heads[order], lengths[order]
    stops = degrees.cumsum()
    labels = labels.copy()
    frontier = np.flatnonzero(is_source)
    while len(frontier):
        counts = degrees[frontier]
        edges = np.arange(counts.sum()) + np.repeat(
            stops[frontier] - counts.cumsum(), counts
        )
        candidates = combine(np.repeat(labels[frontier], counts), lengths[edges])
        targets = heads[edges]
        improved = candidates < labels[targets]
        np.minimum.at(labels, targets[improved], candidates[improved])
        frontier = np.unique(targets[improved])
    return labels
