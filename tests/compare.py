"""Helpers for comparing a DataFrame with a DuckDB query over the same input tables."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def sample_folder(scale: str) -> str:
    """Return the path to the sample tables for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def query_duckdb(folder: str, sql: str):
    """Register the folder's tables as DuckDB views and return the query as a relation."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection.sql(sql)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> int:
    """Assert that the schema and rows match the DuckDB query, and return the row count."""
    expected = query_duckdb(folder, sql)
    actual_schema = [
        (name, DUCKDB_TYPES[spark_type]) for name, spark_type in result.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    expected_rows = expected.fetchall()
    assert_same_rows(result, expected_rows)
    return len(expected_rows)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_numeric = [repr(value) for value in row if not _is_number(value)]
        return non_numeric, [value for value in row if _is_number(value)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and value == value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            got != got and wanted != wanted
        )
    return got == wanted
