"""Queries that run each corpus operator on a table in a data directory and report the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from ebbroute.llm.bpe import encode_texts
from ebbroute.llm.embeddings import link_vectors
from ebbroute.llm.html_text import extract_text
from ebbroute.llm.near_duplicates import classify_documents
from ebbroute.llm.packing import pack_documents
from ebbroute.llm.pii import replace_personal_data
from ebbroute.llm.quality import evaluate_quality
from ebbroute.llm.scoring import score_documents
from ebbroute.llm.substrings import remove_repeats
from ebbroute.llm.tables import read_corpus
from ebbroute.llm.urls import classify_urls
from ebbroute.llm.vocabulary import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SURROGATE_SECRET_CONF = "spark.ebbroute.surrogateSecret"

# URL allow/block rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", "doc_id", "text", *extra_cols)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Read the secret key for PII surrogates from the Spark config, defaulting to an empty key."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, "")
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can test guesses against the surrogates.",
            SURROGATE_SECRET_CONF,
        )
    return secret.encode()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, using a 10% holdout."""
    return score_documents(_read_documents(spark, data_dir))


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: tuple = URL_RULES
) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    classified = classify_urls(
        read_corpus(spark, data_dir, "pages", "page_id", "url"), rules_df
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return encode_texts(_read_documents(spark, data_dir), path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans."""
    pseudonymised = replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    n_replaced = size("surrogates").cast("long").alias("n_replaced")
    return pseudonymised.select("doc_id", "text", n_replaced, "surrogates")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters for its language."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "char_distance", "word_distance"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes and flag the one to keep in each."""
    return classify_documents(_read_documents(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep per cluster."""
    return link_vectors(
        read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences; return each piece's position, checksum and ids."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, path, end_id=END_OF_DOCUMENT).select(
        *("doc_id", "piece", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of its remaining text."""
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each page's HTML, preserving its rendered layout."""
    return extract_text(read_corpus(spark, data_dir, "pages", "page_id", "url", "html"))
