"""Test URL rules against a reference SQL join and hand-computed results."""

import re

from ebbroute.llm.definitions import URL_VERDICTS_SQL
from ebbroute.llm.queries import url_verdicts
from ebbroute.llm.urls import classify_urls
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql, with_clashing_columns, write_with_extra_rows

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://.org/",
        "x://borg/",
    ),
    *(
        "HTTP://WWW.Example.ORG/en/12?x#y",
        "http://example.org/ES/",
        "http://example.org?/es/",
    ),
    *(
        "http://İ.com/de/x://y",
        "http://a.com:80/de/",
        "http://com/fr",
        "a://b.com/de/\n" + "x" * 10**5,
    ),
]


def test_verdicts_match_reference_sql_without_python_udfs(
    spark, small_tables, tmp_path, plans_until
):
    edge_case_rows = [{"page_id": None, "url": url} for url in EDGE_CASE_URLS * 2]
    expected = run_sql(
        URL_VERDICTS_SQL,
        pages=write_with_extra_rows(small_tables, "pages", edge_case_rows, tmp_path),
    )
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert verdicts_df.columns == expected.column_names
    assert_same_rows(verdicts_df, expected)
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", plans_until(verdicts_df))


def test_longest_match_takes_precedence_and_block_wins_ties(spark, either_strategy):
    rules = [
        *(("A.net", None, "allow"), ("net", "/x", "block"), ("b.a.net", "/", "allow")),
        *(
            ("c.net", "/", "allow"),
            ("c.net", "/", "block"),
            (None, "/", "allow"),
            ("org", "/", None),
        ),
    ]
    expected = [
        ("http://a.net", "a.net", "allow"),
        ("http://a.net/xy", "net/x", "block"),
        ("http://www.b.a.net/xy", "b.a.net/", "allow"),
        ("http://c.net/", "c.net/", "block"),
        ("http://a.org/", None, "block"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    verdicts_df = classify_urls(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert_same_rows(
        verdicts_df.where("target_0 = 'extra'").select("url", "rule", "verdict"),
        expected,
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    """The SHA-256 digests of these two URL expressions share the same four-byte prefix."""
    pages = spark.createDataFrame(
        [("http://h52226.test/",), ("http://h70865.test/",)], "url string"
    )
    verdicts_df = classify_urls(
        pages, spark.createDataFrame([("h52226.test", "/", "block")], RULES_SCHEMA)
    )
    assert_same_rows(
        verdicts_df["host", "verdict"],
        [("h52226.test", "block"), ("h70865.test", "allow")],
    )


def test_handles_empty_rules_and_pages(spark):
    pages = spark.createDataFrame([("a://b/",)], "url string")
    rules = spark.createDataFrame([], RULES_SCHEMA)
    assert_same_rows(classify_urls(pages, rules), [("a://b/", "b", "/", None, "allow")])
    assert classify_urls(pages.limit(0), rules).isEmpty()
