"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=/shared/scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. All but the last return only the columns of
`documents`. See each operator for its handling of nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ebbroute.llm.frames import materialise
from ebbroute.llm.near_duplicates import drop_near_duplicates
from ebbroute.llm.pii import replace_personal_data
from ebbroute.llm.quality import evaluate_quality
from ebbroute.llm.queries import build_packing_layout, get_surrogate_key
from ebbroute.llm.substrings import remove_repeats
from ebbroute.llm.tables import read_corpus
from ebbroute.session import build_session
from ebbroute.workspace import discard

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents whose text is null, too short, repetitive or atypical of its language."""
    return evaluate_quality(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words, dropping documents this empties."""
    deduplicated = remove_repeats(docs.select(*COLUMNS))
    return _recompute_n_chars(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No documents are dropped."""
    return _recompute_n_chars(
        replace_personal_data(docs.select(*COLUMNS), get_surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a packed sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, writing each result as Parquet."""
    docs = read_corpus(spark, data_dir, "documents", *COLUMNS)
    for _, stage in STAGES:
        previous = docs
        docs = materialise(stage(spark, docs, data_dir))
        discard(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    given = parser.parse_args()
    run(build_session("ebbroute corpus"), given.data_dir).write.parquet(
        given.output_dir
    )
