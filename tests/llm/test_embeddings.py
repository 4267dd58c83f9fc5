"""Test embedding similarity links against brute-force pairwise cosine similarity."""

import math

import numpy as np

from ebbroute.llm.embeddings import PivotIndex, link_vectors
from ebbroute.llm.queries import embedding_components
from tests.comparing import assert_same_rows, as_tuples
from tests.llm import brute_force
from tests.llm.corpus import table_rows, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def vector_at_cosine(rng, vector, cosine):
    """Return a random vector with the given cosine similarity to a unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_embedding_components_match_brute_force(spark, large_tables):
    reference = brute_force.vector_links(
        table_rows(large_tables, "embeddings", "vec_id", "embedding", "label")
    )
    expected = [
        (vec_id, degree, component, vec_id == component)
        for vec_id, (degree, component) in reference.items()
    ]
    assert_same_rows(embedding_components(spark, large_tables), expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(3000):
        vector = rng.normal(size=64)
        vector /= np.linalg.norm(vector)
        neighbour = 7 * vector_at_cosine(
            rng, vector, 0.930001 if pair_id % 2 else 0.929999
        )
        rows += [
            (2 * pair_id, vector.tolist(), 0),
            (2 * pair_id + 1, neighbour.tolist(), 0),
        ]
    linked_pair_ids = [
        vec_id // 2
        for vec_id, degree, *_ in as_tuples(link_vectors(make_vectors_df(spark, rows)))
        if degree
    ]
    assert (
        all(pair_id % 2 for pair_id in linked_pair_ids)
        and len(linked_pair_ids) >= 0.97 * 3000
    )


def test_dense_cluster_links_are_counted_once_when_index_lists_are_split(
    spark, in_small_blocks
):
    rng = np.random.default_rng(2)
    centre = np.eye(32)[0]
    points = [vector_at_cosine(rng, centre, 0.99) for _ in range(150)]
    points += list(rng.normal(size=(300, 32)))
    rows = [(n, point.tolist(), n % 2) for n, point in enumerate(points + points[:20])]
    result_df = link_vectors(
        make_vectors_df(spark, rows), index=PivotIndex(part_rows=16)
    )
    assert_same_rows(
        result_df.drop("kept"),
        [(n, *expected) for n, expected in brute_force.vector_links(rows).items()],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + n, vector, 1, 0, 10 + n) for n, vector in enumerate(invalid_vectors)]
    rows += [
        *[(2, [1.0, 0.0], 1, 3, 1)] * 2,
        *[
            (1, [1e300, 1e299], 1, 3, 1),
            (3, [1e-300, 0.0], 1, 3, 1),
            (4, [1.0, 0.0], 2, 0, 4),
        ],
        *[
            (5, [1.0, 0.0], None, 0, 5),
            (6, [1.0, 0.0], None, 0, 6),
            (7, [1.0, 0.0, 0.0], 1, 0, 7),
        ],
        (None, [1.0, 0.0], 1, 0, None),
    ]
    result_df = link_vectors(make_vectors_df(spark, [row[:3] for row in rows]))
    assert_same_rows(
        result_df,
        [(n, degree, component, n == component) for n, _, _, degree, component in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(make_vectors_df(spark, [])).isEmpty()
