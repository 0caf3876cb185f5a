"""Queries that run each operator over a full table with production parameters.

Each query takes a session and a directory with ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    transform,
)

from releasedesk.llm import warc
from releasedesk.llm.documents import read_table
from releasedesk.llm.exact_dedup import find_exact_duplicates
from releasedesk.llm.fingerprints import find_edit_duplicates
from releasedesk.llm.identifiers import KINDS
from releasedesk.llm.main_text import extract_main_text
from releasedesk.llm.near_dedup import SimilarityRule, find_near_duplicates
from releasedesk.llm.personal_data import find_personal_data
from releasedesk.llm.sharding import assign_shards
from releasedesk.llm.stages import (
    classify_quality_from_labels,
    pack_for_training,
    build_training_mix,
)
from releasedesk.storage.scratch import resolve_output_folder, materialize_as_parquet

NUM_SHARDS = 40


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its duplicate group, verified by character edit distance."""
    groups = find_edit_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "fingerprint", "component_id", "component_size", "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the format-matched spans, and all spans as a string."""
    seed_spans = F.filter("spans", lambda span: ~span["learned"])
    doc_spans = find_personal_data(read_table(spark, data_dir, "documents")).withColumn(
        "formal", seed_spans
    )
    return doc_spans.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(formal, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        sha2(_format_spans("formal"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under its language's model of trusted text, and whether it is kept."""
    return classify_quality_from_labels(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in training sequences of 512 to 8,192 words."""
    return pack_for_training(spark, read_table(spark, data_dir, "documents"), data_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back and return each page's record."""
    records = warc.deduplicate(
        warc.pages_to_captures(read_table(spark, data_dir, "pages"))
    )
    archives = warc.write_archives(
        records, resolve_output_folder(spark, output_dir).path
    )
    headers = materialize_as_parquet(warc.read_archives(archives, warc.HEADER_COLUMNS))
    resolved = warc.resolve_revisits(headers).withColumn(
        "refers_to", col("original.page_id")
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity of at least 0.85 on three-word shingles)."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityRule(shingle_words=3, percent=85),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
