"""Test that packing preserves all tokens, leaves no gaps and uses a near-optimal sequence count."""

import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbroute.llm.packing import assemble_sequences, pack_documents
from ebbroute.llm.patterns import pack_best_fit_decreasing, fit_patterns, plan_sequences
from ebbroute.llm.queries import WORD_TOKENIZER, packed_pieces
from ebbroute.llm.vocabulary import tokenizer_path
from tests.comparing import assert_same_rows, as_tuples
from tests.llm.corpus import documents, generate_text, table_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens.tobytes()
            )


def assert_tightly_packed(pieces_df, capacity):
    seq_lengths = Counter()
    for sequence_id, offset, length in sorted(
        as_tuples(pieces_df["sequence_id", "offset", "length"])
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= math.ceil(1.02 * seq_lengths.total() / capacity)


def test_packing_report_includes_every_piece(spark, small_tables):
    pieces_df = packed_pieces(spark, small_tables)
    rows = table_rows(small_tables, "documents", "doc_id", "text")
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"), expected_pieces(rows, 4096)
    )
    assert_tightly_packed(pieces_df, 4096)


def test_handles_edge_case_rows_and_skewed_lengths(spark, either_strategy):
    rows = [
        (1, None),
        (2, ""),
        (None, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(4, 4000)),
    ]
    rows += [(5, "a b c")] * 90 + [
        (n, generate_text(n, n % 19)) for n in range(10, 200)
    ]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=64
    )
    result_df = pieces_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert_same_rows(result_df, expected_pieces(rows, 64))
    assert_tightly_packed(pieces_df, 64)
    sequences = dict(as_tuples(assemble_sequences(pieces_df)["sequence_id", "ids"]))
    for sequence_id, offset, ids in as_tuples(
        pieces_df["sequence_id", "offset", "ids"]
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**11]), min_size=1, max_size=40),
    st.integers(1, 8),
)
def test_plan_matches_length_histogram(counts, depth):
    planned_counts = Counter()
    for pattern, num_sequences in plan_sequences(np.array([0, *counts]), depth).items():
        assert sum(length * count for length, count in pattern) <= len(counts)
        for length, count in pattern:
            planned_counts[length] += count * num_sequences
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_patterns_finds_optimal_packing_missed_by_best_fit():
    histogram = 1000 * np.bincount([51, 26, 23, 27, 27, 23, 23], minlength=101)
    plan, residual = fit_patterns(histogram, depth=4)
    assert (
        plan.total() == 2000 < pack_best_fit_decreasing(histogram).total()
        and not residual.any()
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_path(WORD_TOKENIZER), end_id=1
    ).isEmpty()
