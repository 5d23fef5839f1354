"""Helpers for comparing results and querying a landing directory with DuckDB."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from closebook.sources.landing import TABLE_SCHEMAS


def connect_duckdb(landing_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each landing table registered as a view."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(str(landing_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
    return connection


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, selecting only `columns` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(result, *columns))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a small relative tolerance."""

    def sort_key(row: tuple) -> list[tuple]:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    if not any(isinstance(value, float) for row in expected for value in row):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not unexpected and not missing
        ), f"surplus: {unexpected.most_common(3)}, missing: {missing.most_common(3)}"
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""

    def normalise_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, datetime if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        ]

    actual_table = actual.toArrow()
    assert normalise_schema(actual_table) == normalise_schema(expected)
    assert_same_rows(collect_tuples(actual_table), collect_tuples(expected))
