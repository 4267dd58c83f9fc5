"""Exact substring deduplication and profiling of repeat lengths across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, xxhash64

from ebbroute.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    to_binary_array,
    is_space,
    to_list_array,
    find_run_offsets,
    texts_to_bytes,
)
from ebbroute.llm.frames import (
    MAX_ID,
    id_sort_key,
    broadcast_if_small,
    materialise,
    unique_column_name,
    with_batch_columns,
)
from ebbroute.llm.windows import build_first_level, build_next_level, read_blocks
from ebbroute.workspace import discard

_SPANS_TYPE = "array<struct<start:long,stop:long>>"

# Much shorter windows repeat by chance, so starting with them would prune few candidates.
_MAX_INITIAL_WINDOW = 8


def _with_document_key(docs: DataFrame) -> DataFrame:
    key_cols = id_sort_key("doc_id").alias("doc_id"), xxhash64("text").alias("text_key")
    return docs.select(*key_cols, "text")


def _covered_spans(level: DataFrame, length: int) -> DataFrame:
    """Merge each document's windows in `level` into word `spans` and materialise the result."""

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            is_gap = np.diff(block.positions) > length
            starts = block.positions[np.append(True, is_gap)]
            stops = block.positions[np.append(is_gap, True)] + length
            doc_ids, text_keys, doc_starts = block.owners(starts)
            offsets = find_run_offsets(doc_starts)
            spans = pa.StructArray.from_arrays(
                [starts - doc_starts, stops - doc_starts], ["start", "stop"]
            )
            columns = [
                doc_ids[offsets[:-1]],
                text_keys[offsets[:-1]],
                to_list_array(spans, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "text_key", "spans"])

    doc_spans = level.mapInArrow(
        merge_windows, f"doc_id long, text_key long, spans {_SPANS_TYPE}"
    )
    return materialise(doc_spans.distinct())


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    """Return the texts with `spans` removed, their original word counts and removed word counts."""
    data, offsets = texts_to_bytes(texts)
    non_space = np.append(~is_space(data), False)
    after_space = np.append(True, ~non_space[:-1])
    after_space[offsets] = True
    word_starts = np.append(np.flatnonzero(non_space & after_space), len(data))
    word_offsets = np.searchsorted(word_starts, offsets)

    text_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    byte_starts = word_starts[word_offsets[text_idx] + starts]
    byte_stops = np.minimum(
        word_starts[word_offsets[text_idx] + stops], offsets[text_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    bytes_removed, words_removed = (
        np.bincount(text_idx, span_sizes, len(texts)).astype(np.int64)
        for span_sizes in (byte_stops - byte_starts, stops - starts)
    )
    cleaned = to_binary_array(
        retained_bytes, offsets - sizes_to_offsets(bytes_removed)
    ).cast(pa.string())
    cleaned = cleaned.take(
        pa.array(np.arange(len(texts)), mask=texts.is_null().to_numpy(False))
    )
    return [cleaned, pa.array(np.diff(word_offsets)), pa.array(words_removed)]


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position. Words are split on ASCII whitespace
    and compared without normalisation, and all windows are matched against the original input. A
    word is removed with its trailing whitespace; other formatting is preserved. Adds `n_words`,
    `n_removed` and `removed_spans`, the [start, stop) word indices of each removed passage.

    Window doubling stops at `window` words, since repeats of that length cover any longer repeat.

    Null texts stay null and have no words, and null ids sort last. Duplicate rows are treated as
    one document and get the same result. Different texts sharing an id are ordered by their hash.
    Texts are never truncated. Empty input returns no rows, and other columns pass through unless
    their names collide with an output column.
    """
    lengths = [window]
    while lengths[0] > _MAX_INITIAL_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    level = build_first_level(
        _with_document_key(docs), lengths[0], block_bytes, lengths[0] == window
    )
    for shorter, longer in pairwise(lengths):
        previous = level
        level = build_next_level(level, longer - shorter, block_bytes, longer == window)
        discard(previous)
    spans = _covered_spans(level, window)
    discard(level)

    id_col = unique_column_name(docs, "doc_id")
    hash_col = unique_column_name(docs, "text_key")
    spans = broadcast_if_small(spans, 32 * size("spans")).toDF(
        id_col, hash_col, "removed_spans"
    )
    join_condition = (id_sort_key("doc_id") == col(id_col)) & (
        xxhash64("text") == col(hash_col)
    )
    with_spans = (
        docs.drop("removed_spans")
        .join(spans, join_condition, "left")
        .withColumn(
            "removed_spans", coalesce("removed_spans", array().cast(_SPANS_TYPE))
        )
        .drop(id_col, hash_col)
    )
    schema = "text string, n_words long, n_removed long"
    return with_batch_columns(
        with_spans, ["text", "removed_spans"], schema, lambda: _remove_spans
    )


def repeat_profile(
    docs: DataFrame, min_length: int = 5, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Count the words in repeated windows (`n_repeated`) per `doc_id` and window `length`.

    Lengths double from `min_length` until no window repeats. First occurrences are included. Use
    this to estimate the impact of a window size before removing anything. Ids must be unique.
    """
    level = build_first_level(_with_document_key(docs), min_length, block_bytes)
    length = min_length
    level_spans = []
    while True:
        level_spans.append(
            _covered_spans(level, length).withColumn("length", lit(length))
        )
        previous = level
        level = build_next_level(level, length, block_bytes)
        length *= 2
        discard(previous)
        if level.isEmpty():
            discard(level)
            return reduce(DataFrame.union, level_spans).selectExpr(
                f"nullif(doc_id, {MAX_ID}) AS doc_id",
                "length",
                "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_repeated",
            )
