"""Helpers for comparing a DataFrame with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    table = frame.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a small float tolerance."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert is_match, f"got {row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `frame` has the same columns, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types))
        assert (
            frame.dtypes == expected_dtypes
        ), f"got {frame.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(frame, result.fetchall())


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        frame.explain()
    return output.getvalue()


def group_by_label(labelled: DataFrame) -> set[frozenset]:
    """Group (member, label) rows into one set of members per label."""
    groups = defaultdict(set)
    for member, label in rows_of(labelled):
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def merge_overlapping_sets(member_sets: Iterable[Iterable]) -> set[frozenset]:
    """Merge overlapping sets into disjoint connected components."""
    components: set[frozenset] = set()
    for members in map(frozenset, member_sets):
        overlapping = {component for component in components if component & members}
        components = components - overlapping | {members.union(*overlapping)}
    return components


def _order(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
