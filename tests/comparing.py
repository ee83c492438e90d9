"""Helpers for order-independent row comparison and for running the reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.building import ALL_TABLES
from tillscope.queries.definitions import get_sql_definition

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run a reference query against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).execute(get_sql_definition(query_name)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match as multisets. Floats use a tolerance; other values must be exact."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str, query_name: str
) -> int:
    """Assert that columns, types and rows match the reference query, and return the row count."""
    cursor = connect(data_dir).execute(get_sql_definition(query_name))
    sql_types = [
        (column, str(dtype).lower()) for column, dtype, *_ in cursor.description
    ]
    assert result_df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in sql_types
    ], f"got {result_df.dtypes}, wanted {sql_types}"
    expected = cursor.fetchall()
    assert_same_rows(result_df, expected)
    return len(expected)
