"""Parquet and CSV readers with explicit schemas, and writers that preserve arbitrary text."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS blank) WHERE false"
    )


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths) if paths else no_rows(spark, schema)
    )


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(**_build_commit_options())


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer that emits a header, writes nulls as unquoted empty fields and quotes empty strings."""
    return df.write.format("csv").options(
        **_CSV_DIALECT, lineSep="\n", **_build_commit_options()
    )


def create_csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Create a reader for ``create_csv_writer`` output (LF or CRLF) that fails on a wrong header or malformed row."""
    # Spark always reads an unquoted empty field as null. A nullValue that matches no real text
    # prevents quoted empty strings from being read as null too.
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(
            **_CSV_DIALECT,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid4().hex,
        )
    )


def _build_commit_options() -> dict[str, object]:
    return {
        # Skip the _SUCCESS marker so that an empty write leaves the folder unchanged.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        # Give each write its own staging directory. Otherwise, the next write to the same folder
        # would also commit any files left behind by a killed job.
        "mapreduce.job.application.attempt.id": uuid4().int % 2**31,
    }
