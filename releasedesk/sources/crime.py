"""Parse the yearly crime payloads, which have one field per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, expr, posexplode

from releasedesk.functions.dates import MONTH_NAMES, month_start
from releasedesk.functions.payloads import json_records
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.frames import pack_frames
from releasedesk.operators.latest import get_latest_documents

ROBBERY_OFFENCE = "TOTAL DE ROUBO - OUTROS (1)"
FIRST_ROBBERY_YEAR = 2022
SCOPES = {"estado": "state_cases", "capital": "capital_cases"}

# Predicates for the source's statewide and state-capital groups.
_IS_STATE = "group_type = 'ESTADO' AND group_no = 0"
_IS_CAPITAL = "group_type = 'REGIÃO' AND group_no = 1"

_GROUP_KEY = ("area", "group_type", "group_no")
PAYLOAD_KEY = (*_GROUP_KEY, "ref_year")
_MONTH_FIELDS = tuple(name.lower().replace("ç", "c") for name in MONTH_NAMES)
_OFFENCE_FIELDS = ", ".join(
    ["delito STRUCT<delito STRING>", *(f"{month} BIGINT" for month in _MONTH_FIELDS)]
)


def parse_monthly_counts(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one row per group, released month and offence."""
    return (
        _parse_released_months(payloads)
        .selectExpr(
            *_GROUP_KEY,
            "obs_date",
            "counts",
            "posexplode(offences) AS (place, offence)",
        )
        .selectExpr(
            *_GROUP_KEY,
            "obs_date",
            "place + 1 AS offence_pos",
            "offence",
            "counts[place] AS cases",
        )
    )


def build_robbery_series(payloads: DataFrame) -> DataFrame:
    """Return each area's robbery counts as ``state_cases`` and ``capital_cases``, for months present in both scopes."""
    filtered_payloads = payloads.filter(
        f"ref_year >= {FIRST_ROBBERY_YEAR} AND ({_IS_STATE} OR {_IS_CAPITAL})"
    )
    return (
        _parse_released_months(filtered_payloads)
        .withColumn(
            "offence_pos", array_position("offences", ROBBERY_OFFENCE).cast("int")
        )
        .filter("offence_pos > 0")
        .withColumn("cases", expr("get(counts, offence_pos - 1)"))
        .groupBy("area", "obs_date")
        .agg(
            expr(f"max(cases) FILTER (WHERE {_IS_STATE}) AS state_cases"),
            expr(f"max(cases) FILTER (WHERE {_IS_CAPITAL}) AS capital_cases"),
            count("*").alias("scopes"),
        )
        .filter("scopes = 2")
        .drop("scopes")
    )


def build_robbery_frames(payloads: DataFrame, depth: int | None = None) -> DataFrame:
    """Pack the output of ``build_robbery_series`` into one frame per area, with one series per scope."""
    return pack_frames(build_robbery_series(payloads), ["area"], SCOPES, depth=depth)


def _parse_released_months(payloads: DataFrame) -> DataFrame:
    """Return one row per group and month, with ``offences`` and ``counts`` as parallel arrays.

    The source reports unreleased months as zero for every offence, so those months are dropped.
    """
    records = json_records(col("body"), _OFFENCE_FIELDS, ["data", 0, "listaDados"])
    counts_by_month = expr(
        f"array({', '.join(f'records.{month}' for month in _MONTH_FIELDS)})"
    )
    return (
        with_columns_no_pushdown(
            get_latest_documents(payloads, PAYLOAD_KEY), records=records
        )
        .select("*", posexplode(counts_by_month).alias("months_before", "counts"))
        .select(
            *_GROUP_KEY,
            month_start(col("ref_year"), col("months_before") + 1).alias("obs_date"),
            col("records.delito.delito").alias("offences"),
            "counts",
        )
        .filter(
            "obs_date IS NOT NULL AND exists(counts, cases -> cases IS DISTINCT FROM 0)"
        )
    )
