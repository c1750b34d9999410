"""Helpers for comparing a job's output with the result of its SQL definition."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerstar.definitions import build_sql_query

SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql_definition(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            ).create_view(table_path.stem)
        result = connection.sql(build_sql_query(name))
        spark_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""

    def normalize_row(row: tuple) -> tuple:
        return tuple(
            round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
            for value in row
        )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    row_pairs = zip(
        sorted(map(normalize_row, actual), key=sort_key),
        sorted(map(normalize_row, expected), key=sort_key),
    )
    mismatches = [
        (left, right)
        for left, right in row_pairs
        if not all(map(values_match, left, right))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    actual_df: DataFrame, name: str, data_dir: str
) -> None:
    expected_dtypes, expected_rows = run_sql_definition(name, data_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)
