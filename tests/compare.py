"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def values(df: DataFrame, column) -> list:
    """Collect one column or expression into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def _row_sort_key(row: tuple) -> tuple:
    non_numeric_key = [
        repr(sorted(cell.items()) if isinstance(cell, dict) else cell)
        for cell in row
        if not _is_number(cell)
    ]
    return non_numeric_key, [
        (repr(math.isnan(cell)), 0 if math.isnan(cell) else cell)
        for cell in row
        if _is_number(cell)
    ]


def _is_number(cell: object) -> bool:
    return isinstance(cell, int | float) and not isinstance(cell, bool)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and _is_number(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
