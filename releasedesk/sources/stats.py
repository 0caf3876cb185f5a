"""Parse the statistics service's JSON responses. Records stay in the task that selected their response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    count_distinct,
    expr,
    inline,
    size,
    transform,
)

from releasedesk.functions.dates import parse_date
from releasedesk.functions.frames import ANNUAL_LABEL, MONTHLY_LABEL
from releasedesk.functions.numbers import parse_number
from releasedesk.functions.payloads import json_records
from releasedesk.functions.structs import struct_of
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.frames import pack_frames
from releasedesk.operators.latest import get_latest_documents
from releasedesk.operators.skew import salted_join
from releasedesk.operators.wanted import prefilter

# The service's fields for value, period and label.
_RECORD_FIELDS = "V STRING, D3C STRING, D2N STRING"

# Patterns that classify a label by measure. Check the annual one first: annual labels can also contain "mês".
_ANNUAL_PATTERN = "(?iu)12 meses|ano anterior"
_MONTHLY_PATTERN = "(?iu)mês|mensal"


def parse_payload_records(payloads: DataFrame) -> DataFrame:
    """Return the valid records of each table's latest response, numbered from the first record after the header."""
    return _parse_latest_responses(payloads).select("table_code", inline("records"))


def extract_monthly_measures(payloads: DataFrame) -> DataFrame:
    """Return the monthly and annual measures for each table and month in which every label has a value.

    Duplicate periods keep their first record. If several labels match a measure, the first in code point
    order is used. Labels are classified once per response rather than once per record.
    """

    def is_annual(label: Column) -> Column:
        return label.rlike(_ANNUAL_PATTERN)

    def is_monthly(label: Column) -> Column:
        return ~is_annual(label) & label.rlike(_MONTHLY_PATTERN)

    return (
        _parse_latest_responses(payloads)
        .withColumn("labels", array_distinct("records.label"))
        .withColumns(
            {
                "label_count": size("labels"),
                "monthly_label": array_min(F.filter("labels", is_monthly)),
                "annual_label": array_min(F.filter("labels", is_annual)),
            }
        )
        .select("*", inline("records"))
        .groupBy("table_code", "obs_date", "label_count")
        .agg(
            expr(
                "min_by(obs_value, record_no) FILTER (WHERE label = monthly_label) AS monthly_pct"
            ),
            expr(
                "min_by(obs_value, record_no) FILTER (WHERE label = annual_label) AS annual_pct"
            ),
            count_distinct("label").alias("labels_found"),
        )
        .filter("labels_found = label_count")
        .select("table_code", "obs_date", "monthly_pct", "annual_pct", "label_count")
    )


def build_stats_frames(
    entries: DataFrame, payloads: DataFrame, depth: int | None = None
) -> DataFrame:
    """Join each entry to the frame of its table's two measures, optionally limited to the latest ``depth`` dates."""
    measures = extract_monthly_measures(prefilter(payloads, entries, ["table_code"]))
    frames = pack_frames(
        measures,
        ["table_code"],
        {MONTHLY_LABEL: "monthly_pct", ANNUAL_LABEL: "annual_pct"},
        depth=depth,
    )
    return salted_join(entries, frames, ["table_code"], spread_by="entry_id")


def _parse_latest_responses(payloads: DataFrame) -> DataFrame:
    """Parse each table's latest response into an array of valid ``records``."""

    def parse_record(record: Column, index: Column) -> Column:
        month = parse_date(record["D3C"], "yyyyMM")
        value = parse_number(record["V"])
        return struct_of(
            record_no=index, obs_date=month, label=record["D2N"], obs_value=value
        )

    def is_valid(record: Column) -> Column:
        has_month, has_label, has_value = (
            record[name].isNotNull() for name in ("obs_date", "label", "obs_value")
        )
        return (record["record_no"] > 0) & has_month & has_label & has_value

    records = F.filter(
        transform(json_records(col("body"), _RECORD_FIELDS), parse_record), is_valid
    )
    return with_columns_no_pushdown(
        get_latest_documents(payloads, ["table_code"]), records=records
    ).select("table_code", "records")
