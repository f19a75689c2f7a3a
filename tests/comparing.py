"""Helpers for comparing Spark results with equivalent DuckDB queries."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from larder.sources.catalog import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Compare two collected Arrow tables using the same rules as `assert_matches_sql`."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approximate_value, expected_row))


def _approximate_value(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [
            (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
        ]

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: ([value is None for value in row], *sort_key(row))
    )
