"""Cluster near-duplicate documents using DartMinHash.

Each text is represented as a set of lowercase word shingles, weighted by frequency. Two texts
match if their weighted Jaccard similarity meets the threshold, and a duplicate class is a connected
component of the match graph. The search has three stages, none of which materialises all pairs:

1. Collapse texts with identical weighted shingles into a single node.
2. Compare the full signatures of nodes that share an LSH band, and cluster likely matches into
   candidate groups.
3. Shuffle only the texts in candidate groups and compute their exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    hash_windows,
    hash_words,
    combine_hashes,
    iter_slices_by_size,
    concat_ranges,
    find_run_offsets,
    split_words,
    texts_to_bytes,
)
from ebbroute.llm.components import Linker, link_within_groups, with_components
from ebbroute.llm.darts import DartMinHasher
from ebbroute.llm.frames import (
    fingerprint,
    id_sort_key,
    broadcast_if_small,
    materialise,
    unique_column_name,
    with_row_ids,
)
from ebbroute.workspace import discard

_DARTS_PER_BATCH = 1 << 16

# A pair remains a candidate if its estimate is at most this many standard deviations below the
# threshold.
_Z_SCORE_MARGIN = 4.5


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate at the threshold is below 1 in 10,000. `part_rows`
    and `part_bytes` limit how much data a task compares at once and do not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    part_rows: int = 256
    part_bytes: int = 2 << 20

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows


def weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts and the per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts))
    padded_offsets = sizes_to_offsets(np.maximum(np.diff(offsets), shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], np.diff(offsets))] = hash_words(
        words
    )
    shingles, counts = hash_windows(padded_hashes, padded_offsets, shingle_size)
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    run_offsets = find_run_offsets(shingles, np.repeat(np.arange(len(texts)), counts))
    return (
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def _hash_shingle_occurrences(
    shingles: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Expand each weighted set into an unweighted set with one hash per shingle occurrence."""
    hashes = combine_hashes(np.repeat(shingles, counts), concat_ranges(0, counts))
    return np.split(hashes, sizes_to_offsets(counts)[offsets[1:-1]])


def _compute_signatures(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each document's `row` id, shingle `digest` and `sketch` (one byte per coordinate)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = DartMinHasher(config.coordinates)
        for chunk in iter_chunks(batches):
            shingles, counts, offsets = weighted_shingles(
                chunk["text"], config.shingle_words
            )
            sketches = np.empty((len(chunk), config.coordinates), np.uint8)
            for rows in iter_slices_by_size(
                np.diff(offsets) + hasher.volley, _DARTS_PER_BATCH
            ):
                bounds = offsets[rows.start : rows.stop + 1]
                sets = (
                    shingles[bounds[0] : bounds[-1]],
                    counts[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )
                sketches[rows] = hasher.signatures(*sets)
            digests = map(
                xxhash.xxh3_128_digest,
                _hash_shingle_occurrences(shingles, counts, offsets),
            )
            sketch = to_binary_array(
                sketches, np.arange(len(chunk) + 1) * config.coordinates
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": chunk["key"],
                    "bytes": pc.binary_length(chunk["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "sketch": sketch.cast(pa.binary()),
                }
            )

    key = fingerprint("doc_id", "text").alias("key")
    schema = "doc_id long, key array<long>, bytes long, digest binary, sketch binary"
    signatures = docs.select(col("doc_id").cast("long"), key, "text").mapInArrow(
        hash_batches, schema
    )
    return with_row_ids(signatures, "row")


def _make_sketch_linker(config: NearDuplicateConfig, sketch_col: str) -> Linker:
    stddev = math.sqrt(config.coordinates * config.threshold * (1 - config.threshold))
    min_matches = config.coordinates * config.threshold - _Z_SCORE_MARGIN * stddev

    def linker(batch: pa.RecordBatch):
        sketches = texts_to_bytes(batch[sketch_col])[0].reshape(
            len(batch), config.coordinates
        )
        return (
            lambda a, b: (sketches[a] == sketches[b]).sum(axis=1, dtype=np.uint16)
            >= min_matches
        )

    return linker


def _make_text_linker(config: NearDuplicateConfig) -> Linker:
    def linker(batch: pa.RecordBatch):
        are_candidates = _make_sketch_linker(config, "sketch")(batch)
        sets = _hash_shingle_occurrences(
            *weighted_shingles(batch["content"], config.shingle_words)
        )
        parent = list(range(len(batch)))

        def find_root(row: int) -> int:
            while parent[row] != row:
                parent[row] = parent[parent[row]]
                row = parent[row]
            return row

        def union_if_similar(a: int, b: int) -> bool:
            if find_root(a) == find_root(b):
                return False
            overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if (
                is_similar := overlap / (len(sets[a]) + len(sets[b]) - overlap)
                >= config.threshold
            ):
                parent[find_root(b)] = find_root(a)
            return is_similar

        def are_linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            linked = are_candidates(a, b)
            candidates = np.flatnonzero(linked)
            linked[candidates] = list(
                map(union_if_similar, a[candidates].tolist(), b[candidates].tolist())
            )
            return linked

        return are_linked

    return linker


def _drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Materialise members (`group`, `node`, `load`) of non-singleton groups, with `total` load."""
    totals = members.groupBy("group").agg(
        F.sum("load").alias("total"), count("*").alias("size")
    )
    totals = materialise(totals.filter("size > 1").drop("size"))
    non_singletons = materialise(members.join(broadcast_if_small(totals), "group"))
    discard(totals)
    return non_singletons


def _find_candidate_groups(nodes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    band_hashes = (
        xxhash64(
            lit(band),
            substring("sketch", band * config.band_rows + 1, config.band_rows),
        )
        for band in range(config.bands)
    )
    members = _drop_singleton_groups(
        nodes.select(
            explode(array(*band_hashes)).alias("group"), "node", lit(1).alias("load")
        )
    )
    sketches = nodes.selectExpr("node", "sketch AS content")
    components = link_within_groups(
        members, sketches, _make_sketch_linker(config, "content"), config.part_rows
    )
    discard(members)
    return components


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    candidate_groups = _find_candidate_groups(nodes, config)
    candidates = nodes.join(broadcast_if_small(candidate_groups), "node")
    load = greatest("bytes", lit(-(-config.part_bytes // config.part_rows)))
    load = least(load, lit(config.part_bytes)).alias("load")
    members = _drop_singleton_groups(
        candidates.select(
            col("component").alias("group"), "node", load, "key", "sketch"
        )
    )
    texts = docs.select(
        fingerprint("doc_id", "text").alias("key"), col("text").alias("content")
    )
    member_keys = broadcast_if_small(members).select("key", "node", "sketch")
    contents = materialise(texts.join(member_keys, "key").drop("key").distinct())
    components = link_within_groups(
        members, contents, _make_text_linker(config), config.part_bytes
    )
    discard(candidate_groups, members, contents)
    return components


def _find_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the row signatures, and the `head` and `size` for each `digest` in a multi-row class."""
    signatures = _compute_signatures(docs, config)
    rank = struct(id_sort_key("doc_id").alias("order"), "key", "row", "doc_id").alias(
        "rank"
    )
    nodes = materialise(
        signatures.groupBy("digest")
        .agg(
            F.min(struct(rank, "bytes", "sketch")).alias("first"),
            count("*").alias("rows"),
        )
        .selectExpr(
            "digest", "rows", "first.*", "first.rank.row AS node", "first.rank.key"
        )
    )
    components = _cluster_nodes(docs, nodes, config)
    clustered_nodes = with_components(nodes, components)
    representatives = materialise(
        clustered_nodes.groupBy("component")
        .agg(F.min("rank").alias("head"), F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    classes = clustered_nodes.join(
        broadcast_if_small(representatives), "component"
    ).select("digest", "head", "size")
    classes = materialise(classes)
    discard(nodes, components, representatives)
    return signatures, classes


def classify_documents(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its class), `class_size` and `kept`.

    Exactly one row per class is marked as kept, choosing the lowest id with nulls last. Identical
    rows are treated like any other duplicates. A text shorter than the shingle size is padded to
    one shingle, so null, empty and blank texts share a class. Texts are never truncated. Empty
    input returns no rows, and other columns are ignored.
    """
    signatures, classes = _find_duplicate_classes(docs, config)
    return signatures.join(broadcast_if_small(classes), "digest", "left").selectExpr(
        "doc_id",
        "coalesce(head.doc_id, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "head IS NULL OR head.row = row AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `classify_documents` marks as kept, preserving all input columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    signatures, classes = _find_duplicate_classes(docs, config)
    duplicates = signatures.join(broadcast_if_small(classes), "digest").filter(
        "head.row != row"
    )
    duplicates = materialise(
        duplicates.selectExpr("key", "key = head.key AS twin").distinct()
    )
    discard(signatures, classes)

    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, fingerprint("doc_id", "text"))
    duplicate_keys = broadcast_if_small(duplicates).toDF(key_col, "twin")
    deduplicated = keyed_docs.join(duplicate_keys, key_col, "left_anti")
    if not duplicates.filter("twin").isEmpty():
        exact_duplicates = keyed_docs.join(
            duplicate_keys.filter("twin"), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
