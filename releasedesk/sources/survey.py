"""Parse the survey portal's HTML result tables. Each page is converted to a frame within a single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, transform, when

from releasedesk.functions.dates import parse_date
from releasedesk.functions.frames import deduplicate_by_date
from releasedesk.functions.markup import Element
from releasedesk.functions.numbers import parse_number
from releasedesk.functions.structs import struct_of
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.frames import tables_to_frames
from releasedesk.operators.latest import get_latest_documents
from releasedesk.operators.skew import salted_join
from releasedesk.operators.wanted import prefilter
from releasedesk.sources.catalogs import request_codes
from releasedesk.sources.site_pages import visible_page_html

RESULT_TABLE = Element("table", element_id="xgdvConsulta_DXMainTable")
_ROW = Element("tr")
_CELL = Element("t[dh]")


def build_survey_frames(
    entries: DataFrame, pages: DataFrame, depth: int | None = None
) -> DataFrame:
    """Join each entry to the frame of its latest result table, optionally limited to the latest ``depth`` dates.

    The portal's column names are not meaningful, so catalog labels are assigned by position. An entry is
    dropped if its label count differs from the number of value columns, since the labels could be misaligned.
    """
    requests = entries.filter("size(series_labels) > 0").withColumn(
        "codes", request_codes()
    )
    tables = _parse_result_tables(
        get_latest_documents(prefilter(pages, requests, ["codes"]), ["codes"]), depth
    )
    matched_tables = salted_join(
        requests, tables, ["codes"], spread_by="entry_id"
    ).filter("header_cells = size(series_labels) + 1 AND size(table_rows) > 0")
    return tables_to_frames(
        matched_tables.withColumnRenamed("series_labels", "labels").drop(
            "codes", "header_cells"
        )
    )


def _parse_result_tables(pages: DataFrame, depth: int | None) -> DataFrame:
    """Return the column count and rows of each page's table, keeping the last row for each valid date."""
    cell_texts = transform(
        _ROW.contents(RESULT_TABLE.first(visible_page_html())), _CELL.texts
    )
    raw_tables = pages.select("codes", cell_texts.alias("texts")).selectExpr(
        "codes",
        "get(texts, 0) AS header",
        "slice(texts, 2, size(texts)) AS data_rows",
        "exists(data_rows, cells -> get(cells, 0) LIKE '%/%/%') AS by_day",
    )

    def parse_row(cells: Column, row_no: Column) -> Column:
        date_text = get(cells, 0)
        obs_date = when(col("by_day"), parse_date(date_text, "dd/MM/yyyy")).otherwise(
            parse_date(date_text, "MM/yyyy")
        )
        numbers = transform(F.slice(cells, 2, size(cells)), parse_number)
        return struct_of(obs_date=obs_date, row_no=row_no, numbers=numbers)

    rows = deduplicate_by_date(
        F.filter(
            transform("data_rows", parse_row), lambda row: row["obs_date"].isNotNull()
        )
    )
    table_rows = rows if depth is None else F.slice(rows, 1, depth)
    parsed_tables = with_columns_no_pushdown(
        raw_tables, header_cells=size("header"), table_rows=table_rows
    )
    return parsed_tables.select("codes", "header_cells", "table_rows")
