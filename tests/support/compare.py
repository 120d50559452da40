"""Helpers for comparing Spark and DuckDB results by column names, types and values, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from slipgauge.sources.schemas import EXTRA_TABLES, SOURCE_TABLES


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*SOURCE_TABLES, *EXTRA_TABLES):
            path = Path(source_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _describe_columns(actual_table) == _describe_columns(
        expected_table
    ), f"found {_describe_columns(actual_table)}, expected {_describe_columns(expected_table)}"
    assert_rows_equal(actual_table, to_sorted_rows(expected_table))


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                (0,)
                if value is None
                else (1, round(value, 9) if isinstance(value, float) else value)
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
