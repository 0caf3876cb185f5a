"""Data quality checks for catalogs, landed documents and figures, to run around a release day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releasedesk.plans.catalog_checks import validate_catalogs, group_by_shared_series
from releasedesk.plans.figure_checks import (
    find_revised_publications,
    find_total_mismatches,
)
from releasedesk.plans.quarantine import (
    find_invalid_documents,
    find_outages,
    quarantine_table,
)
from releasedesk.sources.landing import Landing
from releasedesk.storage.scratch import resolve_output_folder


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors that would cause a run to drop, skip or fail on a catalog entry."""
    return validate_catalogs(Landing(spark, data_dir))


def indicator_shared_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bank entries that share series, directly or transitively, and so are best refreshed together."""
    return group_by_shared_series(Landing(spark, data_dir)["bank_catalog"])


def landed_document_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable documents and their bodies to ``quarantine`` and list them with the failure reason."""
    table = quarantine_table(resolve_output_folder(spark, output_dir) / "quarantine")
    table.replace(find_invalid_documents(Landing(spark, data_dir)))
    return table.read().drop("document", "body")


def landed_document_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages and payloads whose latest fetch is unparseable, with the time of their last valid fetch."""
    return find_outages(Landing(spark, data_dir))


def unbalanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit balances and vehicle registrations whose components do not sum to their total."""
    return find_total_mismatches(Landing(spark, data_dir))


def bank_revised_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published bank figures that were revised or withdrawn after their release date and need a correction."""
    return find_revised_publications(Landing(spark, data_dir))
