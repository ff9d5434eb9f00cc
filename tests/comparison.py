"""Helpers for comparing a job's result with its reference SQL query in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from presstally.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows are equal, within a floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
