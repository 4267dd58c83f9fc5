"""Pack tokenized documents into fixed-length training sequences.

Texts are tokenized once. Only the histogram of piece lengths is collected to the driver to build
the packing plan (see `patterns`). Each piece is then assigned a slot by its rank among pieces of
the same length. This avoids sorting the pieces, so a skewed length distribution adds no cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    concat_ranges,
)
from ebbroute.llm.frames import broadcast_if_small, materialise
from ebbroute.llm.patterns import Pattern, plan_sequences
from ebbroute.llm.vocabulary import WordEncoder, read_tokenizer

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, nth long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "ranks",
    "each",
    "first_sequence",
    "first_offset",
)


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and split documents into pieces, indexed by `nth` within each `task` and length."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        running_counts = np.zeros(capacity + 1, np.int64)
        for chunk in iter_chunks(batches):
            encoder = encoder or WordEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            chunk_counts = np.bincount(lengths, minlength=capacity + 1)
            local_ranks = np.empty_like(lengths)
            local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, chunk_counts
            )
            running_counts += chunk_counts
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8), 4 * sizes_to_offsets(lengths)
                    ).cast(pa.binary()),
                    "nth": local_ranks,
                }
            )

    pieces = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )
    return materialise(pieces.withColumn("task", spark_partition_id()))


def _plan_to_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Assign a range of piece ranks to every (pattern, length), with `each` pieces per sequence."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    depth: int = 8,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and bin-pack into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder.
    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` within the document,
    `length`, `ids` (little-endian uint32), `sequence_id` and `offset` within the sequence.
    Sequences are numbered and filled contiguously from 0. Fitted patterns have at most `depth`
    pieces.

    A null or empty text produces only `end_id`. Every row is packed, including those with null or
    duplicate ids. Pieces of equal length are assigned slots in input order. Empty input returns no
    rows, and other columns are ignored.
    """
    pieces = _split_into_pieces(docs, tokenizer_path, capacity, end_id)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts = pieces.groupBy("length", "task").count()
    counts = materialise(counts.withColumn("before", running_total - col("count")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count

    slots = _plan_to_slots(docs.sparkSession, plan_sequences(histogram, depth))
    return (
        pieces.join(broadcast_if_small(counts), ["length", "task"])
        # Safe to broadcast: the plan has only a few patterns per length, regardless of corpus size.
        .join(broadcast(slots), "length")
        .withColumn("place", expr("before + nth - first_rank"))
        .filter("place >= 0 AND place < ranks")
        .selectExpr(
            *("doc_id", "piece", "start", "length", "ids"),
            "first_sequence + place DIV each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
