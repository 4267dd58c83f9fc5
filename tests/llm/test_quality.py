"""Tests for quality rules using reference SQL, labelled data and synthetic low-quality text."""

import math
import re

import pytest
from pyspark.sql.functions import col, lit

from ebbroute.llm.definitions import TEXT_MEASURES_SQL
from ebbroute.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from ebbroute.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, as_tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    run_sql,
    table_rows,
    write_with_extra_rows,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\n ",
        "a",
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\nx\n x\nx\r\n \n \nx",
    ),
    *(
        "\U0001f600<b>\xa0#1\x0b\x1c|\u2028 É漢",
        generate_text(1, 60_000),
        generate_text(2, 49),
        generate_text(2, 50),
    ),
    " ".join(map(str, [*range(75), *range(25)])),
]


def test_metrics_match_reference_sql_without_python_udfs(
    spark, small_tables, tmp_path, plans_until
):
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text, "lang": [None, "en"][i % 2]}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs = write_with_extra_rows(small_tables, "documents", edge_case_rows, tmp_path)
    expected = run_sql(TEXT_MEASURES_SQL, documents=docs)
    verdicts_df = quality_verdicts(spark, str(tmp_path))
    actual = verdicts_df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert (True, True) not in as_tuples(actual.select(["base_failed", "kept"]))
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", plans_until(verdicts_df))


def test_verdicts_match_labels(spark, medium_tables):
    kept_by_id = dict(
        as_tuples(
            quality_verdicts(spark, medium_tables).where("n_words >= 50")[
                "doc_id", "kept"
            ]
        )
    )
    labels = table_rows(medium_tables, "labels", "doc_id", "quality")
    for quality in (0, 1):
        verdicts = [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if label == quality and doc_id in kept_by_id
        ]
        assert verdicts.count(bool(quality)) >= 0.98 * len(verdicts) > 0


def test_low_quality_text_is_rejected_with_expected_reason(spark, either_strategy):
    corpus = documents(spark, ((n, generate_text(n, 300)) for n in range(8)))
    corpus = corpus.withColumn("lang", lit("en"))
    clean_text = generate_text(99, 200)
    # Deliberately corrupted versions of one synthetic text.
    cases = [
        *[(clean_text, "en", None)] * 2,
        (clean_text.upper(), "en", "unusual characters"),
        (clean_text.replace(" ", "$$$$ "), "en", "unusual characters"),
        (" ".join(word + "n" for word in clean_text.split()), "en", "unusual words"),
        (clean_text + " " + clean_text, "en", "repetitive"),
        (None, "en", "too short"),
        (clean_text.upper(), "unheard of", None),
        (clean_text.upper(), None, None),
    ]
    docs = spark.createDataFrame(cases, "text string, lang string, expected string")
    verdicts_df = evaluate_quality(
        docs.withColumn("kept", lit("extra")), build_language_references(corpus)
    )
    expected = [(reason, reason, reason is None) for _, _, reason in cases]
    assert_same_rows(verdicts_df.select("expected", "reason", "kept"), expected)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 1], [5, 5]),
        ([3, 0], [0, 2]),
        ([2, 0, 0], [1, 1, 0]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    df = spark.createDataFrame(pairs, "p array<int>, q array<int>")
    actual = [
        row[0]
        for row in df.select(jensen_shannon_distance(col("p"), col("q"))).collect()
    ]
    assert actual == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        documents(spark, []).withColumn("lang", lit("en"))
    ).isEmpty()
