"""Shared document conventions and helpers for applying operator decisions to a documents table.

A document is a row with a ``doc_id`` and a ``text``, and for some operators a ``lang`` or a ``source``.

- Null text is treated as an empty string. A null language or source forms its own group.
- Invalid UTF-8 bytes are read as the replacement character.
- IDs may be null or non-unique. Rows are identified by ``row_key``, and rows with equal keys are duplicates
  (*repeats*). Rows with different IDs never collide; rows that share an ID are distinguished by a 64-bit hash.
- Operators select their input columns before adding new ones, so extra columns cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from releasedesk.storage.scratch import materialize_as_parquet

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# Limits the broadcast of a narrow table to about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, variant: BIGINT>"
_CONTENT_COLUMNS = ("text", "lang", "source")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a content hash, ``variant``. Using a struct makes joins null-safe."""
    content_cols = [col(name) for name in _CONTENT_COLUMNS if name in docs.columns]
    content_hash = xxhash64(
        *content_cols, *(column.isNull() for column in content_cols)
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("variant")
    ).alias("row_key")


def row_key_sort_fields() -> list[Column]:
    """Return sort fields that order by ``row_key`` with null IDs last."""
    return [col("row_key.doc_id").isNull().alias("anonymous"), col("row_key")]


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it is small enough, to avoid shuffling document text."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_ROWS else keys_df


def apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate or drop documents using ``copy_counts``, which has a ``row_key`` and ``copies`` for each input row.

    Only keys whose row count changes are joined to the documents. Copy counts are summed across duplicate keys.
    """
    changes = materialize_as_parquet(
        copy_counts.groupBy("row_key")
        .agg(count("*").alias("repeats"), F.sum("copies").alias("copies"))
        .filter("copies != repeats")
        .selectExpr(
            "row_key", "copies DIV repeats AS each", "mod(copies, repeats) AS spare"
        )
    )
    replicated = _replicate_rows(
        _with_row_key(docs).join(broadcast_if_small(changes), "row_key", "left"),
        coalesce("each", lit(1)),
    )
    remainders = changes.filter("spare > 0")
    if remainders.isEmpty():
        return replicated
    remainder_docs = (
        _with_row_key(docs).join(remainders, "row_key").dropDuplicates(["row_key"])
    )
    return replicated.union(_replicate_rows(remainder_docs, col("spare")))


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs), struct("*").alias("row"))


def _replicate_rows(keyed_docs: DataFrame, num_copies: Column) -> DataFrame:
    return keyed_docs.select(
        "row", explode(array_repeat(lit(0), num_copies.cast("int")))
    ).select("row.*")
