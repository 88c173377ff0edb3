"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from pitchside.plans.definitions import load_definition
from pitchside.sources.tables import Table


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with a view per table in `data_dir`. Return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect `frame`, or only the given columns, as sorted tuples with timestamps in UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_file_errors(unreadable_files: Table) -> list[tuple[str, str]]:
    """Return (file name, error reason) pairs from a table of unreadable files."""
    return [
        (path.rpartition("/")[2], reason)
        for path, reason in rows(unreadable_files.read())
    ]


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that `frame` matches the result of `sql`, ignoring row order. Return the row count."""
    names, expected = run_sql(sql, data_dir)
    actual = rows(frame)
    assert frame.columns == names, f"columns {frame.columns}, expected {names}"
    for got, wanted in zip(actual, _sort_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    return len(actual)


def assert_matches_definition(frame: DataFrame, name: str, data_dir: str | Path) -> int:
    return assert_matches_sql(frame, load_definition(name), data_dir)


def _sort_rows(records: Any) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]

    return sorted(records, key=sort_key)


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
