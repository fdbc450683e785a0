"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from wakeline.schema import TABLE_SCHEMAS


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_normalize_value, value))


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-7
) -> None:
    """Assert that two DataFrames or iterables of tuples contain the same rows, in any order."""
    actual, expected = (
        [
            _normalize_value(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    inexact_indices = {
        i
        for row in (*actual, *expected)
        for i, value in enumerate(row)
        if isinstance(value, float | tuple)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in inexact_indices
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``tables_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(tables_dir, f"{name}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(query, tables_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
