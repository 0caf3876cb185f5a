"""Pipeline stages from raw documents to packed training sequences, with production parameters.

Each stage takes a session, the previous stage's output and the data directory. Every stage except packing
returns documents with exactly the same columns as its input. Edge cases are handled as documented by each
operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from releasedesk.llm.documents import read_table, apply_copy_counts
from releasedesk.llm.exact_dedup import find_exact_duplicates
from releasedesk.llm.mixing import cycled_weights, mix_sources
from releasedesk.llm.near_dedup import find_near_duplicates
from releasedesk.llm.packing import pack_sequences, training_costs
from releasedesk.llm.quality import classify_quality, trusted_ids

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. Null and blank texts are dropped."""
    return _filter_by_decisions(
        docs, classify_quality_from_labels(spark, docs, data_dir)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Fully identical rows are also reduced to one."""
    return _filter_by_decisions(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (similarity >= 0.8 on five-word shingles). All blank texts are kept."""
    return _filter_by_decisions(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the training mix. Each document appears zero, one or two times and keeps its original id."""
    return apply_copy_counts(docs, build_training_mix(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all words of all rows into sequences of the allowed lengths."""
    return pack_sequences(docs, training_costs(SEQUENCE_LENGTHS))


def classify_quality_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Classify document quality, using the documents marked good in the ``labels`` table as the trusted set."""
    return classify_quality(docs, trusted_ids(read_table(spark, data_dir, "labels")))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Build a training mix of 1.5 times the corpus size, with at most two epochs per source."""
    return mix_sources(docs, cycled_weights(SOURCE_WEIGHTS), volume=1.5, max_epochs=2)


def _filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return apply_copy_counts(
        docs, decisions.select("row_key", col("kept").cast("int").alias("copies"))
    )
