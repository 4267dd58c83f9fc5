"""Naive reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def lowest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_classes(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words((text or "").lower())
        shingle_counts[doc_id] = Counter(windows(tokens, 5) or [tuple(tokens)])
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, ids in inverted_index.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += min(
                shingle_counts[a][shingle], shingle_counts[b][shingle]
            )
    sizes = {doc_id: counts.total() for doc_id, counts in shingle_counts.items()}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]
    return lowest_reachable(texts, edges)


def words_without_repeats(
    texts: dict[int, str | None], length: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for i, window in enumerate(windows(tokens, length)):
            if window in seen:
                removed.update(range(i, i + length))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed
        ]
    return deduplicated


def vector_links(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return the similarity graph degree and component id for each (id, vector, label) row."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = lowest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        node: (int(n), components[node])
        for node, n in zip(ids.tolist(), adjacency.sum(axis=1))
    }
