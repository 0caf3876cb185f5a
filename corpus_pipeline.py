"""Filter, deduplicate, mix and pack raw documents into training sequences.

spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from releasedesk.llm import stages
from releasedesk.llm.documents import read_table
from releasedesk.session import build_session
from releasedesk.storage.scratch import resolve_output_folder, scratch_scope

STAGES = [
    ("quality", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("near_dedup", stages.drop_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return each chunk's position in the packed sequences.

    Each stage's output is checkpointed as Parquet and read back as the next stage's input. Output is committed under
    the stage name only when complete, so a rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = output_folder / name
        if not checkpoint.exists():
            with scratch_scope(spark), checkpoint.built_aside() as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
        docs = spark.read.parquet(checkpoint.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
