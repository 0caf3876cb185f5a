"""Helpers for comparing results against expected rows and reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.sources.landing import SCHEMAS

# Free-text columns that the reference SQL does not produce.
FREE_TEXT_COLUMNS = {"body", "line"}


def run_sql(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a landing directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[..., Column],
    schema: str,
    inputs: Sequence,
) -> list:
    """Evaluate the expression for each input. Inputs must be tuples if the schema has multiple columns."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [
        value for (value,) in df.select(expression(*map(col, df.columns))).collect()
    ]


def read_data_files(directory: str) -> dict[str, bytes]:
    """Return the contents of every data file under a directory, keyed by path."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return {str(path): path.read_bytes() for path in paths}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: Path | str
) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert columns == [
        column for column in result_df.columns if column not in FREE_TEXT_COLUMNS
    ]
    assert_same_rows(map(tuple, result_df.select(*columns).collect()), expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with doubles rounded and placed last, so floating-point error cannot misalign rows."""
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded_doubles = [
        (index, float(f"{value:.8g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return [index for index, _ in rounded_doubles], exact_values, rounded_doubles


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
