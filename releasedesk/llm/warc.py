"""Write and read deduplicated web archives, and resolve their revisit records.

A *captures* DataFrame has one row per record: ``page_id``, ``url``, ``captured_at``, ``record_type`` (response or
revisit), ``payload_digest`` (hex SHA-1), ``http_head`` and, for responses, ``payload`` and ``payload_bytes``.
Only the headers are shuffled by digest. They are aggregated map-side to one original per digest, and the join
back to the captures spreads heavily duplicated payloads across tasks to avoid skew.

Tasks stream the archives through ``pyarrow.fs``, so a directory may be a shared mount or an
``hdfs``, ``s3``, ``s3a``, ``gs`` or ``abfs`` URI.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    first,
    length,
    lit,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from releasedesk.llm import warc_format
from releasedesk.operators.skew import join_groups, get_shuffle_partitions
from releasedesk.storage.folder import Folder
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Placeholder for a missing capture timestamp.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "archive": pa.string(),
    }
)
HEADER_COLUMNS = tuple(
    name for name in _RECORD_SCHEMA.names if name not in ("http_head", "payload")
)
_MANIFEST_SCHEMA = "archive STRING, records BIGINT, bytes BIGINT"
# Bytes of records that a read task buffers before yielding a batch.
_BATCH_BYTES = 2**23
# Higher levels compress web pages only slightly better and take twice as long.
_GZIP_LEVEL = 2


def pages_to_captures(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a response. Null html becomes an empty payload."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(
            *([] if captured_at is None else [captured_at]), lit(UNKNOWN_TIME)
        ).alias("captured_at"),
        lit("response").alias("record_type"),
        sha1(payload).alias("payload_digest"),
        concat(lit(header_prefix), length(payload), lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
    )


def deduplicate(captures: DataFrame, min_payload_bytes: int = 1000) -> DataFrame:
    """Keep one response per payload and convert the others to revisits that reference it as their ``original``.

    The response with the largest ``page_id`` is kept (nulls last), with ties broken by latest timestamp, then
    greatest url. Exact duplicates of that capture also remain responses, as do payloads under ``min_payload_bytes``,
    where a revisit saves no space. Existing revisits are pointed at the retained response; if there is none, their
    ``original`` is null and they are otherwise unchanged.
    """
    needs_original = col("has_revisit") | (col("members") > 1) & (
        col("original_bytes") >= min_payload_bytes
    )
    joined = _with_originals(captures, _find_originals(captures).where(needs_original))
    is_duplicate = (col("payload_bytes") >= min_payload_bytes) & (
        col("original") != _capture_key()
    )
    is_revisit = (col("record_type") == "revisit") | coalesce(is_duplicate, lit(False))
    return joined.select(
        "page_id",
        "url",
        "captured_at",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "payload_digest",
        "http_head",
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the response with the same digest to populate ``payload_bytes`` and ``original``.

    ``original`` is a struct of ``page_id``, ``captured_at`` and ``url``. It is null for responses and for revisits
    with no matching response. If ``records`` has a ``payload`` column, revisit payloads are restored as well.
    """
    originals = _find_originals(records).where("has_revisit")
    restored_columns = {"payload_bytes": coalesce("payload_bytes", "original_bytes")}
    if "payload" in records.columns:
        responses = _with_originals(
            records.where("record_type = 'response'"), originals
        ).where("original IS NOT NULL")
        original_payloads = responses.groupBy("payload_digest").agg(
            first("payload").alias("original_payload")
        )
        originals = originals.join(original_payloads, "payload_digest", "left")
        restored_columns["payload"] = coalesce("payload", "original_payload")
    joined = _with_originals(records, originals).withColumns(restored_columns)
    return joined.select(
        *records.columns,
        expr("if(record_type = 'revisit', original, NULL) AS original"),
    )


def write_archives(
    records: DataFrame, output_dir: str, archive_bytes: int = 2**30
) -> DataFrame:
    """Write deduplicated records as ``.warc.gz`` files and return a manifest of ``archive``, ``records`` and ``bytes``.

    Each record is a separate gzip member with regenerated headers, and files roll over on reaching ``archive_bytes``.
    Tasks write hidden temporary files. Only files from attempts that Spark commits are then renamed, so a failed
    or duplicate attempt leaves no visible archive. Control characters in URLs are percent-encoded.
    """
    output_dir = Folder(records.sparkSession, output_dir).address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        captures = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_capture in captures:
            archive = f"{output_dir}/{uuid4().hex}.warc.gz"
            count, size = _write_temp_archive(
                archive, chain([first_capture], captures), archive_bytes
            )
            yield pa.record_batch(
                {"archive": [archive], "records": [count], "bytes": [size]}
            )

    def commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_system, path in map(
                _resolve_filesystem, batch["archive"].to_pylist()
            ):
                if file_system.get_file_info(path).type == fs.FileType.NotFound:
                    file_system.move(_temp_path(path), path)
            yield batch

    with scratch_scope(records.sparkSession) as keep:
        return keep(
            materialize_as_parquet(
                records.mapInArrow(write_partition, _MANIFEST_SCHEMA)
            ).mapInArrow(commit_archives, _MANIFEST_SCHEMA)
        )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the URI of each ``archive`` under ``input_dir``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return reader.load(input_dir).select(col("path").alias("archive"))


def read_archives(
    archives: DataFrame, columns: Sequence[str] = tuple(_RECORD_SCHEMA.names)
) -> DataFrame:
    """Read each archive's responses and revisits as captures, with ``record_id``, ``refers_to_id`` and ``archive``.

    With ``HEADER_COLUMNS``, payloads are validated and measured but do not leave the task. A corrupt or truncated
    record fails the job instead of being silently dropped.
    """
    schema = pa.schema(_RECORD_SCHEMA.field(name) for name in columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            for rows in _read_capture_batches(archive):
                yield pa.RecordBatch.from_pylist(rows, schema)

    num_partitions = min(
        max(archives.count(), 1), get_shuffle_partitions(archives.sparkSession)
    )
    return (
        archives.select("archive")
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def _capture_key() -> Column:
    return struct("page_id", "captured_at", "url")


def _find_originals(captures: DataFrame) -> DataFrame:
    is_response = col("record_type") == "response"
    return captures.groupBy("payload_digest").agg(
        F.count("*").alias("members"),
        bool_or(~is_response).alias("has_revisit"),
        F.max(when(is_response, _capture_key())).alias("original"),
        F.max("payload_bytes").alias("original_bytes"),
    )


def _with_originals(captures: DataFrame, originals: DataFrame) -> DataFrame:
    return join_groups(
        captures,
        originals,
        ["payload_digest"],
        spread_by="page_id, captured_at, url",
        how="left",
    )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith(("file:", "/")):
        return fs.LocalFileSystem(), address.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _temp_path(path: str) -> str:
    parent_dir, _, file_name = path.rpartition("/")
    return f"{parent_dir}/_{file_name}.draft"


def _write_temp_archive(
    archive: str, captures: Iterator[dict], archive_bytes: int
) -> tuple[int, int]:
    """Write captures to a temporary file until it reaches ``archive_bytes``; return the capture count and file size."""
    file_system, path = _resolve_filesystem(archive)
    parent_dir, _, file_name = path.rpartition("/")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        _temp_path(path), compression=None, buffer_size=2**20
    ) as stream:
        count, size = 0, stream.write(
            _compress_gzip_member(
                warc_format.serialize_warcinfo(file_name, datetime.now(UTC))
            )
        )
        for capture in captures:
            count, size = count + 1, size + stream.write(
                _compress_gzip_member(warc_format.serialize_capture(capture))
            )
            if size >= archive_bytes:
                break
    return count, size


def _compress_gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def _read_capture_batches(archive: str) -> Iterator[list[dict]]:
    file_system, path = _resolve_filesystem(archive)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(file_system.open_input_stream(path), 2**20) as stream:
        for fields, block in warc_format.read_records(stream):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(
                    {**warc_format.parse_capture(fields, block), "archive": archive}
                )
                buffered_bytes += len(block) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows
