"""Order-insensitive assertions for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "place_dim",
    "user_dim",
    "visit_fact",
    "place_feed",
    "user_feed",
    "user_archive",
)


def open_in_duckdb(
    data_dir: str, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view over each of the given tables in `data_dir`."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"first unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[0]}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tables: Iterable[str] = TABLES
) -> None:
    """Assert that `actual` has the same columns and rows as the result of running `sql` in DuckDB."""
    with open_in_duckdb(data_dir, tables) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
