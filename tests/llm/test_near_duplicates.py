"""Test near-duplicate classes against brute-force pairwise Jaccard similarity."""

import random

import numpy as np
import pytest

from ebbroute.llm.components import connected_components
from ebbroute.llm.darts import DartMinHasher
from ebbroute.llm.near_duplicates import (
    NearDuplicateConfig,
    classify_documents,
    drop_near_duplicates,
)
from ebbroute.llm.queries import near_duplicate_classes
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, table_rows


def generate_near_duplicates(seed):
    """Generate repeatedly edited texts, with many pairs just above or below the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(n, 80) for n in range(3)]
    for i in range(150):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("size", "scale"), [(1, 0.7), (8, 40.0), (30_000, 2.0)])
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**63, size=size, dtype=np.uint64)
    weights = scale * rng.random((2, size))
    offsets = np.array([0, size, 2 * size])
    a, b = DartMinHasher(2048).signatures(
        np.tile(elements, 2), weights.ravel(), offsets
    )
    assert np.mean(a == b) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.04
    )


def test_near_duplicate_classes_match_brute_force(spark, small_tables):
    texts = dict(table_rows(small_tables, "documents", "doc_id", "text"))
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in brute_force.near_duplicate_classes(texts).items()
    ]
    assert_same_rows(
        near_duplicate_classes(spark, small_tables).drop("class_size"), expected
    )


def test_splitting_buckets_preserves_classes(spark, in_small_blocks):
    texts = generate_near_duplicates(1)
    config = NearDuplicateConfig(part_rows=12, part_bytes=6000)
    classes_df = classify_documents(documents(spark, texts.items()), config)
    assert_same_rows(
        classes_df["doc_id", "class_id"],
        brute_force.near_duplicate_classes(texts).items(),
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    numbers = [str(number) for number in range(14)]
    rows = [
        *[(1, None, 1, True), (2, "", 1, False), (3, " \n", 1, False)],
        *[
            (4, "Two words", 4, True),
            (4, "Two words", 4, False),
            (None, "two\tWORDS", 4, False),
        ],
        *[(5, "two", 5, True), (5, "same id", 5, True), (None, "no id", None, True)],
        *[
            (6, long_text, 6, True),
            (7, long_text[:-999], 6, False),
            (8, long_text[: len(long_text) // 2], 8, True),
        ],
        # Sharing 8 of 10 shingles exactly meets the similarity threshold; 7 of 10 does not.
        *[(9, " ".join(numbers), 9, True), (10, " ".join(numbers[:12]), 9, False)],
        (11, " ".join(numbers[3:]), 11, True),
        *[
            (12, "x " * 104, 12, True),
            (13, "x " * 84, 12, False),
            (14, "x " * 50, 14, True),
        ],
    ]
    docs_df = documents(spark, (row[:2] for row in rows))
    assert_same_rows(
        classify_documents(docs_df).drop("class_size"), [(r[0], *r[2:]) for r in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"], [row[:2] for row in rows if row[3]]
    )


def test_connected_components_handles_long_path_and_star_graphs(spark, in_small_blocks):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 300)]
        + [(900, 901)] * 2
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    stats_df = components_df.groupBy("component").agg({"node": "min", "*": "count"})[
        "min(node)", "count(1)"
    ]
    assert_same_rows(stats_df, [(0, 401), (-299, 299), (900, 2)])


def test_empty_input_returns_no_classes(spark):
    assert classify_documents(documents(spark, [])).isEmpty()
