"""Find near-duplicate vectors with a pivot-permutation index (Tellez, Chávez and Navarro, 2013).

Each vector is represented by its nearest reference points (pivots), ordered by distance, and added
to the posting lists of the first few. Vectors in the same list that share enough pivots form
candidate pairs, which are verified by cosine similarity. Links are counted within each tile, so the
full edge list is never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from ebbroute.kernels.graphs import label_components
from ebbroute.llm.arrays import iter_chunks, to_list_array, concat_ranges
from ebbroute.llm.components import connected_components, with_components
from ebbroute.llm.frames import (
    fingerprint,
    broadcast_if_small,
    materialise,
    with_batch_columns,
    with_row_ids,
)
from ebbroute.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    assign_partition,
    partition_count,
    second_part_offsets,
    align_batches_to_groups,
)
from ebbroute.workspace import discard

_VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are a sample of `4 * sqrt(n)` distinct vectors, capped at `max_pivots`. Each vector is
    represented by its `described` nearest pivots and indexed under the first `posted`. Candidate
    pairs must share at least `min_shared` pivots. Posting lists longer than `part_rows` are split,
    which does not affect the results.
    """

    max_pivots: int = 16_384
    described: int = 16
    posted: int = 6
    min_shared: int = 4
    part_rows: int = 512


def _normalise_vectors(vectors: pa.ListArray, dim: int | None = None) -> np.ndarray:
    """L2-normalise the vectors, then zero-pad or truncate them to `dim` dimensions."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(sizes.max(initial=1), dim or 0)))
    matrix[np.repeat(np.arange(len(sizes)), sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _choose_pivots(nodes: DataFrame, threshold: float, index: PivotIndex) -> np.ndarray:
    """Sample well-separated pivots, since noise would decide the order of near-identical ones."""
    num_rows = max(nodes.count(), 1)
    sample_size = min(math.ceil(4 * math.sqrt(num_rows)), index.max_pivots)
    sampled_nodes = nodes.filter(
        pmod(col("key")[1], lit(num_rows)) < 2 * sample_size
    ).orderBy("key")
    sample = (
        sampled_nodes.limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots = _normalise_vectors(sample).astype(np.float32)
    num_pivots = 0
    max_similarity = math.cos(1.5 * math.acos(threshold))
    for vector in pivots:
        if not (pivots[:num_pivots] @ vector > max_similarity).any():
            pivots[num_pivots], num_pivots = vector, num_pivots + 1
    return pivots[:num_pivots]


def _with_permutations(
    nodes: DataFrame, pivots: np.ndarray, num_nearest: int
) -> DataFrame:
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    (num_pivots, dim), num_nearest = pivots.shape, min(num_nearest, len(pivots))

    def find_nearest_pivots(vectors: pa.ListArray) -> list[pa.Array]:
        distance = -(_normalise_vectors(vectors, dim) @ broadcast_pivots.value.T)
        nearest = np.argpartition(distance, num_nearest - 1)[:, :num_nearest]
        order = np.argsort(np.take_along_axis(distance, nearest, axis=1))
        ranked_pivots = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        return [
            to_list_array(
                ranked_pivots.ravel(), np.arange(len(vectors) + 1) * num_nearest
            )
        ]

    chunk_size = _VALUES_PER_BATCH * dim // (num_pivots + dim)
    return with_batch_columns(
        nodes,
        ["embedding"],
        "pivots array<int>",
        lambda: find_nearest_pivots,
        chunk_size,
    )


def _find_tile_links(
    tile: pa.RecordBatch, split: int, threshold: float, index: PivotIndex
) -> tuple:
    """Return a tile's linked row pairs, skipping those also in a lower pivot's posting list."""
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    columns = np.unique(pivots, return_inverse=True)[1].reshape(pivots.shape)

    def count_shared_pivots(mask: np.ndarray) -> np.ndarray:
        membership = np.zeros((len(tile), columns.max() + 1), np.float32)
        np.put_along_axis(membership, columns, mask, axis=1)
        membership = membership[:, membership.sum(axis=0) > 1]
        return membership[: split or None] @ membership[split:].T

    lower_pivot_mask = (pivots < tile["pivot"][0].as_py()) & (
        np.arange(pivots.shape[1]) < index.posted
    )
    min_shared = min(index.min_shared, pivots.shape[1])
    candidates = (count_shared_pivots(np.ones(pivots.shape)) >= min_shared) & (
        count_shared_pivots(lower_pivot_mask) == 0
    )
    if not split:
        candidates = np.triu(candidates, 1)
    left = np.flatnonzero(candidates.any(axis=1))
    right = np.flatnonzero(candidates.any(axis=0))
    unit_vectors = _normalise_vectors(tile["embedding"])
    linked = np.nonzero(
        candidates[np.ix_(left, right)]
        & (unit_vectors[left] @ unit_vectors[split + right].T >= threshold)
    )
    return left[linked[0]], split + right[linked[1]]


def _search_posting_lists(
    indexed_nodes: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Materialise the link count (`links`) and local component `root` per `node` and tile."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(
            iter_chunks(batches, "embedding", _VALUES_PER_BATCH), *TILE_KEY
        ):
            node_ids = batch["node"].to_numpy()
            copy_counts = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            roots = node_ids.copy()
            for start, second_start, stop in zip(
                offsets, second_part_offsets(batch, offsets), offsets[1:]
            ):
                if stop - start > 1:
                    left, right = _find_tile_links(
                        batch[start:stop], second_start - start, threshold, index
                    )
                    np.add.at(link_counts, start + left, copy_counts[start + right])
                    np.add.at(link_counts, start + right, copy_counts[start + left])
                    roots[start:stop] = node_ids[
                        start + label_components(stop - start, left, right)
                    ]
            yield pa.record_batch(
                {"node": node_ids, "links": link_counts, "root": roots}
            ).filter(link_counts > 0)

    postings = indexed_nodes.withColumn(
        "pivot", explode(F.slice("pivots", 1, index.posted))
    )
    postings = postings.withColumn(
        "group", xxhash64("label", size("embedding"), "pivot")
    )
    list_sizes = postings.groupBy("group").count()
    oversized_lists = materialise(list_sizes.filter(col("count") > index.part_rows))
    num_parts = partition_count(coalesce("count", lit(1)), index.part_rows)
    partitioned_postings = (
        postings.join(broadcast_if_small(oversized_lists), "group", "left")
        .withColumns({"parts": num_parts, "part": assign_partition(num_parts)})
        .drop("count", "label")
    )
    tiles = replicate_to_tiles(partitioned_postings, col("parts"))
    tile_links = materialise(
        tiles.mapInArrow(search_tiles, "node long, links long, root long")
    )
    discard(oversized_lists)
    return tile_links


def _vector_dedup_key() -> Column:
    """Return a fingerprint of the label and embedding, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return when(
        has_id_and_label & is_finite & is_nonzero, fingerprint("label", "embedding")
    )


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns each row's `vec_id`, `n_links`, `component_id` (the lowest id in its connected
    component) and `kept` (whether the row has that id). The index can miss links, but never links
    a pair below the threshold, which is checked in double precision. Identical vectors, including
    duplicate rows, are always linked.

    Rows with a null id or label are never linked, nor are vectors that are null, empty, all zeros
    or contain a null or non-finite value. Vectors of different dimensions are not compared. Empty
    input produces no rows, and other columns are ignored.
    """
    keyed_vectors = vectors.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        _vector_dedup_key().alias("key"),
    )
    nodes = with_row_ids(
        keyed_vectors.filter("key IS NOT NULL")
        .groupBy("key", "label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "node",
    )
    pivots = _choose_pivots(nodes, threshold, index)
    indexed_nodes = materialise(
        _with_permutations(nodes.drop("key", "first_id"), pivots, index.described)
    )
    tile_links = _search_posting_lists(indexed_nodes, threshold, index)
    components = connected_components(tile_links.selectExpr("node AS a", "root AS b"))

    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialise(
        with_components(nodes, components)
        .join(link_counts, "node", "left")
        .selectExpr(
            "key", "component", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        .filter("n_links > 0")
    )
    representatives = materialise(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("head"))
    )
    results = materialise(
        linked_nodes.join(broadcast_if_small(representatives), "component").select(
            "key", "n_links", "head"
        )
    )
    discard(nodes, indexed_nodes, tile_links, components, linked_nodes, representatives)
    return keyed_vectors.join(broadcast_if_small(results), "key", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(head, vec_id) AS component_id",
        "head IS NULL OR head = vec_id AS kept",
    )
