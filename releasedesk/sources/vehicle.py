"""Parse the vehicle manufacturers' release dates, download pages and workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from releasedesk.functions.dates import parse_date, parse_leading_date
from releasedesk.functions.markup import Element, extract_attribute, strip, text_of
from releasedesk.functions.numbers import parse_number
from releasedesk.functions.structs import struct_of
from releasedesk.operators.columns import with_columns_no_pushdown
from releasedesk.operators.frames import tables_to_frames, collect_latest_first
from releasedesk.operators.skew import salted_join
from releasedesk.operators.wanted import prefilter
from releasedesk.sources.site_pages import get_latest_pages, visible_page_html

HEADING = Element("h4")
DOWNLOAD_TAB = Element("div", ("et_pb_tab_content",))
_LINK = Element("a")

# Link text on the download page that identifies the workbook covering all vehicle types.
WORKBOOK_CAPTION = "(automóveis, comerciais leves, caminhões, ônibus, total)"

_DATE_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![\p{L}\p{N}_])"
_HEADER_ROW = 5
_VALUE_COLUMNS = ("col_b", "col_c", "col_d", "col_e", "col_f")


def extract_release_dates(site_pages: DataFrame) -> DataFrame:
    """Return each area's next release date, taken as the first date in its home page headings."""
    headings = array_join(HEADING.texts(visible_page_html()), " ")
    heading_dates = get_latest_pages(site_pages, "vehicle_home").select(
        "area", regexp_extract_all(headings, lit(_DATE_PATTERN), 0).alias("dates")
    )
    return heading_dates.select(
        "area",
        parse_date(get("dates", 0), "dd/MM/yyyy").alias("release_date"),
        size("dates").alias("dates_found"),
    )


def extract_workbook_links(site_pages: DataFrame) -> DataFrame:
    """Return the workbook URL for each area.

    A link with the same text as an earlier one is treated as a correction: it keeps the earlier link's
    position and overrides its URL.
    """
    links = transform(
        _LINK.with_tags(coalesce(DOWNLOAD_TAB.first(visible_page_html()), lit(""))),
        lambda link: struct_of(
            text=text_of(link), href=extract_attribute(link, "href")
        ),
    )
    return (
        with_columns_no_pushdown(
            get_latest_pages(site_pages, "vehicle_links"), links=links
        )
        .withColumn(
            "caption",
            get(
                F.filter("links.text", lambda text: text.contains(WORKBOOK_CAPTION)), 0
            ),
        )
        .selectExpr(
            "area",
            "try_element_at(filter(links, link -> link.text = caption), -1).href AS sheet_url",
            "size(array_distinct(links.text)) AS link_count",
        )
    )


def build_workbook_frames(sheets: DataFrame, depth: int | None = None) -> DataFrame:
    """Build a frame from each workbook's labeled columns, optionally limited to the latest ``depth`` dates.

    Duplicate months keep the last row, and duplicate labels keep the first column. Map-side aggregation means
    each task shuffles a workbook only once, even if it was ingested many times. The header is aggregated
    together with the data rows, so a single scan covers both.
    """
    is_header = col("row_no") == _HEADER_ROW
    labels = when(is_header, array(*(strip(col(name)) for name in _VALUE_COLUMNS)))
    obs_date = when(~is_header, parse_leading_date(col("col_a")))
    deduplicated_rows = (
        sheets.filter(isnotnull("sheet_url") & (col("row_no") >= _HEADER_ROW))
        .groupBy("sheet_url", labels.alias("labels"), obs_date.alias("obs_date"))
        .agg(array(*map(_parse_last_row_number, _VALUE_COLUMNS)).alias("numbers"))
    )
    monthly_row = when(isnotnull("obs_date"), struct("obs_date", "numbers"))
    tables = (
        deduplicated_rows.groupBy("sheet_url")
        .agg(
            collect_latest_first(monthly_row, depth).alias("table_rows"),
            collect_list("labels").alias("headers"),
            count("obs_date").alias("months"),
        )
        .filter("months > 0")
        .select("sheet_url", "table_rows", explode("headers").alias("labels"))
        .filter("exists(labels, label -> label != '')")
    )
    labeled_series_sql = "filter(series, s -> s.label != '' AND array_position(series.label, s.label) = s.label_pos)"
    return tables_to_frames(tables).withColumn("series", expr(labeled_series_sql))


def build_area_frames(
    links: DataFrame, sheets: DataFrame, depth: int | None = None
) -> DataFrame:
    """Join each area to the frame of its linked workbook."""
    workbooks = build_workbook_frames(prefilter(sheets, links, ["sheet_url"]), depth)
    return salted_join(links, workbooks, ["sheet_url"], spread_by="area")


def _parse_last_row_number(column: str) -> Column:
    return max_by(parse_number(col(column)), "row_no")
