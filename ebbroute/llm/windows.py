"""Find repeated word windows by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can repeat only if both its halves do. Only the shortest windows are therefore enumerated
in full, and each later level pairs the repeated windows of the previous one. Text is read once and
never shuffled.

Documents are processed in blocks of a few megabytes, within which words have consecutive positions.
A window is a position and a 64-bit hash. At each level a block deduplicates its hashes and
partitions them into buckets, and each bucket returns those that also occur in other blocks.
Duplicates found within a block go to that block's own bucket, along with its document metadata.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    hash_windows,
    hash_words,
    combine_hashes,
    pack,
    concat_ranges,
    find_run_offsets,
    split_words,
    texts_to_bytes,
    unpack,
)
from ebbroute.llm.frames import materialise

_MESSAGE_SCHEMA = "bucket long, block long, windows binary, documents binary"
_LEVEL_SCHEMA = "block long, windows binary, documents binary, size long"


class Block(NamedTuple):
    """The windows of a block of documents, sorted by position.

    `documents` holds sorted ids, text keys and start positions. `names` holds the window hashes.
    """

    number: int
    documents: np.ndarray
    positions: np.ndarray
    names: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id, text key and start position of the document containing each position."""
        return self.documents[
            :, np.searchsorted(self.documents[2], positions, side="right") - 1
        ]


def _encode(
    offsets: np.ndarray, positions: np.ndarray, *extra_columns: np.ndarray
) -> pa.Array:
    """Encode each run of windows as one binary value that compresses well in the shuffle.

    Positions are delta-encoded, and bytes of equal significance are stored contiguously.
    """
    sizes = np.diff(offsets)
    deltas = np.diff(positions, prepend=0)
    run_starts = offsets[:-1][sizes > 0]
    deltas[run_starts] = positions[run_starts]
    planes = [
        plane
        for c in (deltas, *extra_columns)
        for plane in c.copy().view(np.uint8).reshape(-1, 8).T
    ]
    data = np.empty(len(planes) * len(positions), np.uint8)
    indices = concat_ranges(len(planes) * offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for plane in planes:
        data[indices] = plane
        indices += strides
    return to_binary_array(data, len(planes) * offsets).cast(pa.binary())


def _decode(values: pa.Array, num_columns: int) -> list[np.ndarray]:
    """Decode the output of `_encode` into offsets, positions and any extra columns."""
    data, byte_offsets = texts_to_bytes(values)
    offsets = byte_offsets // (8 * num_columns)
    sizes = np.diff(offsets)
    indices = concat_ranges(byte_offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    decoded = np.empty((num_columns, len(indices), 8), np.uint8)
    for column in decoded:
        for plane in column.T:
            plane[:] = data.take(indices)
            indices += strides
    deltas, *extra_columns = decoded.view(np.int64).reshape(num_columns, -1)
    prefix_sums = sizes_to_offsets(deltas)
    return [
        offsets,
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes),
        *extra_columns,
    ]


def _partition_windows(
    block: Block, num_buckets: int, exclude_first: bool
) -> Iterator[pa.RecordBatch]:
    def build_messages(
        bucket_ids: Sequence[int], windows: pa.Array, documents: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            bucket_ids,
            np.full(len(bucket_ids), block.number),
            windows,
            documents,
        ]
        return pa.record_batch(columns, ["bucket", "block", "windows", "documents"])

    order = np.argsort(block.names)
    run_offsets = find_run_offsets(block.names[order])
    first_indices = np.minimum.reduceat(order, run_offsets[:-1])
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[first_indices] = False
    candidates = np.flatnonzero(~is_duplicate)
    if not exclude_first:
        is_duplicate[first_indices[np.diff(run_offsets) > 1]] = True
    local_duplicates = _encode(
        np.array([0, is_duplicate.sum()]),
        block.positions[is_duplicate],
        block.names[is_duplicate],
    )
    yield build_messages(
        [-1 - block.number], local_duplicates, pa.array([pack(*block.documents)])
    )

    bucket = (block.names[candidates] & num_buckets - 1).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    candidates = candidates[order]
    bucket = bucket[order].astype(np.int64)
    run_offsets = find_run_offsets(bucket)
    positions = block.positions[candidates]
    sort_keys = block.owners(positions)[:2] if exclude_first else ()
    windows = _encode(run_offsets, positions, block.names[candidates], *sort_keys)
    yield build_messages(
        bucket[run_offsets[:-1]], windows, pa.nulls(len(windows), pa.binary())
    )


def _filter_repeated_windows(messages: pa.Table, exclude_first: bool) -> pa.Table:
    """Filter the windows of one bucket to those that repeat."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    windows = messages["windows"].combine_chunks()
    offsets, positions, hashes, *sort_keys = _decode(windows, 4 if exclude_first else 2)
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    sizes = np.diff(run_offsets)
    is_duplicate = (
        np.zeros(len(order), bool) if exclude_first else np.repeat(sizes > 1, sizes)
    )
    for column in sort_keys:
        rank = np.where(is_duplicate, np.iinfo(np.int64).max, column[order])
        is_duplicate |= rank > np.repeat(
            np.minimum.reduceat(rank, run_offsets[:-1]), sizes
        )
    indices = np.sort(order[is_duplicate])
    offsets = np.searchsorted(indices, offsets)
    duplicates = messages.set_column(
        2, "windows", _encode(offsets, positions[indices], hashes[indices])
    )
    return duplicates.filter(np.diff(offsets) > 0)


def _merge_block_messages(messages: pa.Table) -> pa.Table:
    _, positions, hashes = _decode(messages["windows"].combine_chunks(), 2)
    positions, indices = np.unique(positions, return_index=True)
    return pa.table(
        {
            "block": messages["block"][:1],
            "windows": _encode(np.array([0, len(indices)]), positions, hashes[indices]),
            "documents": messages["documents"].drop_null(),
            "size": [len(indices)],
        }
    )


def _find_repeated_windows(
    df: DataFrame, iter_blocks: Callable, num_buckets: float, exclude_first: bool
) -> DataFrame:
    num_buckets = 1 << int(num_buckets).bit_length()

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            if len(block.names):
                yield from _partition_windows(block, num_buckets, exclude_first)

    def filter_bucket(messages: pa.Table) -> pa.Table:
        return _filter_repeated_windows(messages, exclude_first)

    duplicates = (
        df.mapInArrow(partition_blocks, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_bucket, _MESSAGE_SCHEMA)
    )
    return materialise(
        duplicates.groupBy("block")
        .applyInArrow(_merge_block_messages, _LEVEL_SCHEMA)
        .filter("size > 0")
    )


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Decode each row of a level into a `Block`."""
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            _, positions, hashes = _decode(batch["windows"][row : row + 1], 2)
            yield Block(
                block_id, unpack(batch["documents"][row].as_py(), 3), positions, hashes
            )


def build_first_level(
    docs: DataFrame, length: int, block_bytes: int, exclude_first: bool = False
) -> DataFrame:
    """Stage the repeated windows of `length` words from rows of (`doc_id`, `text_key`, `text`).

    With `exclude_first`, the first occurrence of each window, ordered by id, text key and position,
    is omitted. Rows with the same id and text key are treated as one document.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for block_id, chunk in zip(
            block_ids, iter_chunks(batches, "text", block_bytes)
        ):
            doc_keys = np.stack(
                [chunk["doc_id"].to_numpy(), chunk["text_key"].to_numpy()]
            )
            doc_keys, row_indices = np.unique(doc_keys, axis=1, return_index=True)
            words, offsets = split_words(chunk["text"].take(row_indices))
            hashes, counts = hash_windows(hash_words(words), offsets, length)
            # Skip one position after each document so that windows never pair across documents.
            starts = offsets[:-1] + np.arange(len(row_indices))
            documents = np.vstack([doc_keys, starts])
            yield Block(
                block_id,
                documents,
                concat_ranges(starts, counts),
                hashes.view(np.int64),
            )

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return _find_repeated_windows(
        docs, iter_blocks, total_bytes / block_bytes, exclude_first
    )


def build_next_level(
    level: DataFrame, extra_words: int, block_bytes: int, exclude_first: bool = False
) -> DataFrame:
    """Stage the repeated windows that are `extra_words` longer than those of `level`.

    `extra_words` must not exceed the window length of `level`.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for block_id, documents, positions, hashes in read_blocks(batches):
            right_indices = np.searchsorted(positions, positions + extra_words).clip(
                max=len(positions) - 1
            )
            has_pair = positions[right_indices] == positions + extra_words
            pair_hashes = combine_hashes(
                hashes[has_pair].view(np.uint64), hashes[right_indices[has_pair]]
            )
            yield Block(
                block_id, documents, positions[has_pair], pair_hashes.view(np.int64)
            )

    num_windows = level.agg(F.sum("size")).first()[0] or 0
    return _find_repeated_windows(
        level, iter_blocks, 8 * num_windows / block_bytes, exclude_first
    )
