"""Helpers for comparing Spark results with DuckDB results and handwritten expected rows."""

import math
from contextlib import redirect_stdout
from io import StringIO
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillmark.cli import discover_queries
from tillmark.crosscheck import expand_sql_references
from tillmark.sources.schemas import SOURCE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_query_test_params(*modules: ModuleType) -> list:
    """Return the modules' query functions as pytest parameters, using their names as test IDs."""
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in discover_queries(module).items()
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir``, expanding any references to stored queries."""
    with database(data_dir) as connection:
        return connection.sql(expand_sql_references(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative tolerance for doubles."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(data)
            if isinstance(data, DataFrame)
            else sorted(data, key=_sort_key)
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row} of {len(actual_rows)} rows, expected {expected_row} of {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``data_dir``."""
    with database(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(type_name, type_name))
            for name, type_name in zip(relation.columns, duckdb_types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        expected = relation.fetchall()
    assert (
        expected or allow_empty
    ), "the statement gives no rows, so the comparison would prove nothing"
    assert_rows(df, expected)
