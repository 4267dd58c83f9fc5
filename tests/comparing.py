"""Helpers for comparing rows regardless of order and running the reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbroute.definitions import build_sql_query
from ebbroute.sources.inputs import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(files).create_view(table)
        return connection.sql(sql).to_arrow_table()


def reference_rows(name: str, data_dir: str) -> list[dict]:
    """Run the SQL definition of a relation and return its rows."""
    return run_sql(build_sql_query(name), data_dir).to_pylist()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, (int, str)) or value is None
    ]
    timestamps = [value.timestamp() for value in row if hasattr(value, "timestamp")]
    return (
        exact_values,
        timestamps,
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over `data_dir`."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
