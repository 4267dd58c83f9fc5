"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbroute.sources.inputs import table_path

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "key_0",
        "text_key",
        "text_key_0",
        "node",
        "group",
        "count",
        "size",
        "words",
    ),
    *(
        "kept",
        "reason",
        "n_words",
        "rule",
        "Verdict",
        "host",
        "target_0",
        "twin",
        "value",
        "kind",
    ),
    *(
        "surrogates",
        "removed_spans",
        "ids",
        "length",
        "score",
        "c0",
        "pivot",
        "dotted.name",
    ),
)

_COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_SYLLABLES = "ka lo mi ren tu sa vel or ni da".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(["."] + [""] * 9)

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that test for name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).select(
        "*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def write_with_extra_rows(
    data_dir: str, table_name: str, rows: list[dict], output_dir
) -> pa.Table:
    """Copy a table from `data_dir` to `output_dir` with `rows` appended, and return the result."""
    source = pq.read_table(table_path(data_dir, table_name))
    combined = pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)])
    pq.write_table(combined, table_path(str(output_dir), table_name))
    return combined
