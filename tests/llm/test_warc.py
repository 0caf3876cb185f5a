"""Tests that WARC archives deduplicate payloads and round-trip every page. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from releasedesk.llm import warc, warc_format
from tests.support import collect_sorted_rows

LARGE_PAGE = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n</p>" * 30
PAGES = [
    (1, "https://a.example/1", LARGE_PAGE),
    (5, "https://a.example/5 \r\nWARC-Type: revisit", LARGE_PAGE),
    (None, None, LARGE_PAGE),
    (2, "https://b.example/ü", "é" * 500),
    (3, "https://b.example/ü", "é" * 500),
    (3, "https://b.example/ü", "é" * 500),
    (6, "https://c.example/", "x" * 999),
    (7, "https://c.example/", "x" * 999),
    (8, "", None),
    (0, None, ""),
    (9, "https://d.example/", "long " * 500_000),
]


def archive_pages(spark, pages: list[tuple], output_dir: Path, **options):
    pages_df = spark.createDataFrame(
        pages, "page_id BIGINT, url STRING, html STRING"
    ).withColumn("payload", lit(1))
    return warc.write_archives(
        warc.deduplicate(warc.pages_to_captures(pages_df)),
        f"file://{output_dir}",
        **options,
    )


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    archives_df = archive_pages(spark, PAGES, tmp_path / "with space", archive_bytes=1)
    assert archives_df.agg(count("*"), F.sum("records")).first() == (
        len(PAGES),
        len(PAGES),
    )
    listing_df = warc.list_archives(spark, str(tmp_path))
    records = warc.resolve_revisits(warc.read_archives(listing_df)).collect()

    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (p[0], p[2] or "") for p in PAGES
    )
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    assert all(row.payload_bytes == len(row.payload) for row in records)
    responses = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    revisits = {
        row.page_id: (row.original.page_id, responses[row.refers_to_id])
        for row in records
        if row.original
    }
    assert revisits == {1: (5, 5), None: (5, 5), 2: (3, 3)}
    urls = {row.page_id: row.url for row in records}
    assert (urls[2], urls[0]) == ("https://b.example/ü", None)
    assert urls[5] == "https://a.example/5%20%0D%0AWARC-Type:%20revisit"


def test_skewed_payload_is_stored_once_and_records_use_separate_gzip_members(
    many_partitions, tmp_path
):
    pages = [
        (n, f"https://e.example/{n}", "same " * 300 if n < 400 else f"page {n}")
        for n in range(1200)
    ]
    archive_pages(many_partitions, pages, tmp_path)
    members = []
    for remaining in (path.read_bytes() for path in tmp_path.iterdir()):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(b"same same" in member for member in members) == 1
    assert (
        sum(
            b"WARC-Refers-To-Target-URI: https://e.example/399\r\n" in member
            for member in members
        )
        == 399
    )


def test_merging_crawls_repoints_old_revisits_to_retained_response(spark, tmp_path):
    for crawl, page_ids in (("old", (1, 2)), ("new", (3,))):
        archive_pages(
            spark,
            [(n, f"https://f.example/{n}", LARGE_PAGE) for n in page_ids],
            tmp_path / "in" / crawl,
        )
    crawls_df = warc.read_archives(warc.list_archives(spark, str(tmp_path / "in")))
    merged_df = warc.read_archives(
        warc.write_archives(warc.deduplicate(crawls_df), str(tmp_path / "out")),
        warc.HEADER_COLUMNS,
    )
    (response,) = merged_df.filter("record_type = 'response'").collect()
    assert collect_sorted_rows(merged_df, "page_id", "refers_to_id") == [
        (1, response.record_id),
        (2, response.record_id),
        (3, None),
    ]
    unresolved_df = warc.resolve_revisits(merged_df.filter("page_id < 3"))
    assert (
        collect_sorted_rows(unresolved_df, "payload_bytes", "original")
        == [(None, None)] * 2
    )


def test_failed_job_leaves_no_visible_archive(spark, tmp_path):
    pages_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS page_id", "'u' AS url", "'text' AS html"
    )
    records_df = warc.pages_to_captures(pages_df).withColumn(
        "original", lit(None).cast("string")
    )
    # Inject an invalid digest so the last task fails after it has started writing its file.
    corrupt_df = records_df.withColumn(
        "payload_digest", expr("if(page_id = 39, 'no digest', payload_digest)")
    )
    with pytest.raises(PySparkException):
        warc.write_archives(corrupt_df, str(tmp_path))
    assert (
        list(tmp_path.iterdir()) and warc.list_archives(spark, str(tmp_path)).isEmpty()
    )


def test_reads_third_party_record_and_rejects_malformed_records():
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n <http://g.example/>\r\n"
        f"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    record = header.encode() + block + b"\r\n\r\n"
    (capture,) = (
        warc_format.parse_capture(*raw_record)
        for raw_record in warc_format.read_records(io.BytesIO(record))
    )
    assert (capture["url"], capture["payload"], capture["page_id"]) == (
        "http://g.example/",
        b"hello",
        None,
    )
    for malformed_record in (
        record[:-6],
        record.replace(b"hello", b"hallo"),
        gzip.compress(record),
    ):
        with pytest.raises(ValueError):
            list(warc_format.read_records(io.BytesIO(malformed_record)))
