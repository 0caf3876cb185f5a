"""Read the manually maintained catalogs that define the indicators and their series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    ltrim,
    split,
    when,
)

from releasedesk.functions.numbers import finite
from releasedesk.operators.union import union_labelled
from releasedesk.sources.landing import SCHEMAS, Landing
from releasedesk.storage.folder import Folder

CATALOG_PUBLISHERS = ("bank", "survey", "stats")

# Paths relative to the catalog directory. Each may be a file or a directory of files.
CATALOG_FILES = {
    "bank": "bank_catalog.json",
    "survey": "survey_catalog.json",
    "stats": "stats_catalog.csv",
}

_ARRAY_COLUMNS = ("series_ids", "series_labels")


@dataclass(frozen=True)
class _LandingWithCatalogFiles(Landing):
    catalog_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        publisher = table.removesuffix("_catalog")
        if publisher not in CATALOG_FILES:
            return super().__getitem__(table)
        if publisher == "stats":
            return read_csv_catalog(self.spark, self.folder(table).path)
        return read_json_catalog(self.spark, self.folder(table).path, publisher)

    def folder(self, table: str) -> Folder:
        file_name = CATALOG_FILES.get(table.removesuffix("_catalog"))
        return (
            Folder(self.spark, self.catalog_dir) / file_name
            if file_name
            else super().folder(table)
        )


def open_landing(
    spark: SparkSession, path: str, catalog_dir: str | None = None
) -> Landing:
    """Open the landing tables. If ``catalog_dir`` is given, catalogs are read only from its ``CATALOG_FILES``."""
    return (
        _LandingWithCatalogFiles(spark, path, catalog_dir)
        if catalog_dir
        else Landing(spark, path)
    )


def is_complete(catalog: DataFrame) -> Column:
    """Return a predicate that is true when none of an entry's fields is null or an empty string."""
    checks = (
        f"nvl({name}, '') != ''" if dtype == "string" else f"{name} IS NOT NULL"
        for name, dtype in catalog.dtypes
    )
    return expr(" AND ".join(checks))


def get_all_entries(landing: Landing, publisher: str) -> DataFrame:
    """Return a publisher's catalog with ``indicator``, the name used in the log. Surveys use their event name."""
    catalog = landing[f"{publisher}_catalog"]
    return _with_event_as_indicator(catalog) if publisher == "survey" else catalog


def get_valid_entries(landing: Landing, publisher: str) -> DataFrame:
    """Return the entries eligible for a run: bank entries need an indicator, and all others must be complete."""
    entries = get_all_entries(landing, publisher)
    return entries.filter(
        "indicator IS NOT NULL" if publisher == "bank" else is_complete(entries)
    )


def get_entry_events(landing: Landing) -> DataFrame:
    """Return ``publisher``, ``entry_id``, ``event`` and ``indicator`` for the valid entries of all three catalogs."""
    entries = {name: get_valid_entries(landing, name) for name in CATALOG_PUBLISHERS}
    return union_labelled(entries, "publisher").select(
        "publisher", "entry_id", "event", "indicator"
    )


def distinct_codes() -> Column:
    """Return an entry's distinct, non-null series codes."""
    return array_distinct(array_compact("series_ids"))


def explode_entry_codes(entries: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per entry and distinct ``series_code``, with any additional ``columns``."""
    return entries.select(
        "entry_id", *columns, explode(distinct_codes()).alias("series_code")
    )


def request_codes() -> Column:
    """Return an entry's series codes as a comma-separated string for portal requests."""
    return array_join("series_ids", ",")


def multiplier_or_default() -> Column:
    return coalesce(finite(col("multiplier")), lit(1.0))


def read_json_catalog(spark: SparkSession, path: str, publisher: str) -> DataFrame:
    """Read files that each contain a JSON array of entries. Codes and labels may be arrays or JSON-encoded strings.

    The read fails if a file is not a JSON array. An entry with a type mismatch, such as a non-numeric multiplier,
    has its series set to null, so it is reported rather than published with a guessed value and blocks no other entry.
    """
    # Reading an array as a string yields its JSON text, so both representations can be parsed the same way.
    schema = SCHEMAS[f"{publisher}_catalog"].replace("ARRAY<STRING>", "STRING")
    # Strip the byte order mark that some editors prepend.
    raw_entries = from_json(
        ltrim("value", lit("\ufeff")), "array<string>", {"mode": "FAILFAST"}
    )
    entry = from_json(
        "text", f"{schema}, mistyped STRING", {"columnNameOfCorruptRecord": "mistyped"}
    )
    files = spark.read.text(path, wholetext=True)
    entries = files.select(explode(raw_entries).alias("text")).select(
        inline(array(entry))
    )
    array_columns = {
        name: when(isnull("mistyped"), from_json(name, "array<string>"))
        for name in _ARRAY_COLUMNS
    }
    return entries.withColumns(array_columns).drop("mistyped")


def read_csv_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the statistics catalog. Empty fields and missing trailing fields are null."""
    return spark.read.csv(
        path,
        schema=SCHEMAS["stats_catalog"],
        header=True,
        escape='"',
        multiLine=True,
        mode="PERMISSIVE",
    )


def load_catalog_files(
    spark: SparkSession, bank_path: str, survey_path: str, stats_path: str
) -> DataFrame:
    """Load the three catalogs into a common schema. Each path is a file or a directory of files."""
    catalogs = {
        "bank": read_json_catalog(spark, bank_path, "bank"),
        "survey": _with_event_as_indicator(
            read_json_catalog(spark, survey_path, "survey")
        ),
        "stats": read_csv_catalog(spark, stats_path).withColumn(
            "series_ids", split("variable_codes", ",")
        ),
    }
    return union_labelled(catalogs, "publisher").select(
        "publisher",
        "entry_id",
        "event",
        "indicator",
        "subtitle",
        "table_code",
        *_ARRAY_COLUMNS,
        request_codes().alias("request_codes"),
        multiplier_or_default().alias("multiplier"),
        coalesce("is_raw", lit(False)).alias("is_raw"),
    )


def _with_event_as_indicator(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("indicator", col("event"))
