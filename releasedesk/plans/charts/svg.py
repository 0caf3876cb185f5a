"""Render chart points as SVG images.

SVG is text, so rendering is an aggregation: column expressions scale the points and convert them to
elements, which are concatenated per chart. This needs one shuffle and no graphics library on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    datediff,
    dense_rank,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    nullif,
    rint,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from releasedesk.functions.axes import month_ticks, round_ticks
from releasedesk.functions.dates import month_label
from releasedesk.functions.markup import escape_xml
from releasedesk.functions.wording import lookup_option, concat_ordered
from releasedesk.plans.charts.lines import gap_grid_ticks, index_ticks, rate_ticks
from releasedesk.plans.charts.points import BAR_STYLES, ChartStyle
from releasedesk.plans.fuel_history import ADJUSTMENT_THRESHOLD_PCT
from releasedesk.plans.reports.fuel import gap_colour

MEDIA_TYPE = "image/svg+xml"

# Canvas size and bounds of the plot area shared by the panels, in pixels.
WIDTH, HEIGHT = 1024, 762
_LEFT, _RIGHT, _TOP, _BOTTOM = 56, 948, 140, 730
# Panel padding: top for the title and highest labels, bottom for the lowest labels and dates.
_HEADROOM, _FOOTROOM = 44, 56
# Fraction of each date's slot width taken up by its bars.
_BAR_WIDTH_RATIO = 0.84
# Minimum vertical spacing between line end labels.
_END_LABEL_HEIGHT = 16
# Above this span in percentage points, a gap chart's fixed grid is too dense to read, so the step scales with the span.
_MAX_GAP_GRID_SPAN = 150
_BAND_COLOUR = "mistyrose"


def render_charts(
    points: DataFrame, headings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``media_type`` and ``image`` to ``headings``, which must have ``title`` and ``caption`` columns.

    A chart with no points is rendered as its heading on an empty canvas.
    """
    is_bar_chart = col("style").isin(*BAR_STYLES)
    axes = when(is_bar_chart, _render_bar_axis()).otherwise(_render_line_axes())
    background = when(
        expr("series_place = 0"), _concat_elements(_render_panel_title(), axes)
    )
    layer = _concat_elements(
        background,
        when(is_bar_chart, _render_bars()).otherwise(_render_line()),
        when(expr("panel_no = 0"), _render_legend()),
    )
    chart_bodies = (
        _with_end_label_positions(_scale_series(points, keys, is_bar_chart), keys)
        .select(
            *keys,
            struct("panel_no", "series_place").alias("place"),
            layer.alias("layer"),
        )
        .groupBy(*keys)
        .agg(concat_ordered(col("layer"), col("place")).alias("drawing"))
    )
    title_size = least(lit(32), floor(try_divide(lit(1500), length("title"))))
    content = _concat_elements(
        _svg_element("rect", width=WIDTH, height=HEIGHT, fill="white"),
        _svg_text(
            col("title"),
            x=24,
            y=52,
            text_anchor="start",
            font_size=title_size,
            font_weight="bold",
        ),
        _svg_text(
            col("caption"),
            x=24,
            y=82,
            text_anchor="start",
            font_size=16,
            fill="dimgray",
        ),
        col("drawing"),
    )
    canvas = {"xmlns": "http://www.w3.org/2000/svg", "width": WIDTH, "height": HEIGHT}
    image = _svg_element(
        "svg",
        content,
        **canvas,
        font_family="sans-serif",
        font_size=12,
        text_anchor="middle",
    )
    return (
        headings.join(chart_bodies, list(keys), "left")
        .withColumns({"media_type": lit(MEDIA_TYPE), "image": image.cast("binary")})
        .drop("drawing")
    )


def _scale_series(
    points: DataFrame, keys: Sequence[str], is_bar_chart: Column
) -> DataFrame:
    """Return one row per panel and series, with ``points`` sorted by date and the panel's position and scale."""
    chart_window = Window.partitionBy(*keys)
    panel_window = Window.partitionBy(*keys, "panel")
    y_extents = (expr("base + obs_value"), col("label_y"), when(is_bar_chart, 0.0))
    point = struct(
        "obs_date", "tick_label", "obs_value", "base", "colour", "label", "label_y"
    )
    y_min, y_max = col("lowest"), col("highest")
    axis_min = when(
        _is_gap_line(), least(y_min, lit(ADJUSTMENT_THRESHOLD_PCT))
    ).otherwise(y_min)
    has_gap_grid = (
        _is_gap_line()
        & (y_max - axis_min <= _MAX_GAP_GRID_SPAN)
        & (F.abs(axis_min) <= _MAX_GAP_GRID_SPAN)
    )
    grid = when(has_gap_grid, gap_grid_ticks(axis_min, y_max)).when(
        ~is_bar_chart, round_ticks(axis_min, y_max)
    )
    return (
        points.repartition(*keys)
        .groupBy(*keys, "style", "panel", "series_no", "series")
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.min(least(*y_extents)).alias("lowest"),
            F.max(greatest(*y_extents)).alias("highest"),
        )
        .withColumns(
            {
                "lowest": F.min("lowest").over(panel_window),
                "highest": F.max("highest").over(panel_window),
                "series_place": row_number().over(panel_window.orderBy("series_no"))
                - 1,
                "series_count": count("*").over(panel_window),
                "panel_no": dense_rank().over(chart_window.orderBy("panel")) - 1,
                "panel_height": (_BOTTOM - _TOP)
                / F.size(collect_set("panel").over(chart_window)),
            }
        )
        .withColumn("grid", grid)
        .selectExpr(
            "*",
            "coalesce(array_min(grid), lowest, 0) AS floor_value",
            "nvl(nullif(coalesce(array_max(grid), highest) - floor_value, 0), 1) AS value_span",
            f"{_TOP} + panel_no * panel_height AS panel_top",
            f"panel_top + panel_height - {_FOOTROOM} AS floor_y",
            f"(panel_height - {_HEADROOM + _FOOTROOM}) / value_span AS y_scale",
            "points[0].obs_date AS first_date",
            "element_at(points, -1).obs_date AS last_date",
            f"{_RIGHT - _LEFT} / greatest(datediff(last_date, first_date), 1) AS day_width",
            f"{_RIGHT - _LEFT} / size(points) AS slot_width",
        )
    )


def _with_end_label_positions(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``end_label_y``: the y position of a line's end, shifted down just enough to avoid the labels above."""
    label_window = Window.partitionBy(*keys, "panel").orderBy(
        asc_nulls_last("end_y"), "series_place"
    )
    end_y, offset = col("end_y"), col("room")
    return (
        series.withColumn("end_y", _value_to_y(element_at("points", -1)["label_y"]))
        .withColumn("room", row_number().over(label_window) * _END_LABEL_HEIGHT)
        .withColumn("end_label_y", F.max(end_y - offset).over(label_window) + offset)
    )


def _is_gap_line() -> Column:
    return col("style") == ChartStyle.GAP_LINE.value


def _render_bars() -> Column:
    is_grouped = col("style") == ChartStyle.GROUPED_BARS.value
    group_width = col("slot_width") * _BAR_WIDTH_RATIO
    width = group_width / when(is_grouped, col("series_count")).otherwise(1)
    offset = (
        when(is_grouped, col("series_place") * width).otherwise(0) - group_width / 2
    )

    def render_bar(point: Column, slot: Column) -> Column:
        left = _slot_to_x(slot) + offset
        start = _value_to_y(point["base"])
        end = _value_to_y(point["base"] + point["obs_value"])
        size = {"width": _format_px(width), "height": _format_px(F.abs(end - start))}
        label_y = _value_to_y(point["label_y"]) + when(
            point["obs_value"] < 0, 13
        ).otherwise(-4)
        return _concat_elements(
            _svg_element(
                "rect",
                x=_format_px(left),
                y=_format_px(least(start, end)),
                **size,
                fill=point["colour"],
            ),
            _svg_element(
                "text",
                point["label"],
                x=_format_px(left + width / 2),
                y=_format_px(label_y),
                font_size=11,
            ),
        )

    return array_join(F.transform("points", render_bar), "")


def _render_bar_axis() -> Column:
    label_y = _format_px(col("floor_y") + 36)
    date_labels = F.transform(
        "points",
        lambda point, slot: _svg_text(
            point["tick_label"], x=_format_px(_slot_to_x(slot)), y=label_y
        ),
    )
    return _concat_elements(_render_horizontal_line(lit(0), "black"), date_labels)


def _render_line() -> Column:
    """Render a line and its end label.

    A path can have thousands of points, so coordinates are integer tenths of a pixel, which format faster.
    """

    def build_path_command(point: Column, index: Column) -> Column:
        command = when(get("points", index - 1)["obs_value"].isNull(), "M").otherwise(
            "L"
        )
        x, y = (
            floor(coord * 10).cast("string")
            for coord in (
                _date_to_x(point["obs_date"]),
                _value_to_y(point["obs_value"]),
            )
        )
        return concat(command, x, lit(" "), y)

    last_point = element_at("points", -1)
    path = array_join(F.transform("points", build_path_command), "")
    stroke = {
        "stroke": last_point["colour"],
        "stroke_width": 25,
        "stroke_linejoin": "round",
    }
    label_position = {
        "x": _RIGHT + 6,
        "y": _format_px(col("end_label_y") + 5),
        "text_anchor": "start",
    }
    label_colour = when(_is_gap_line(), gap_colour(last_point["obs_value"])).otherwise(
        last_point["colour"]
    )
    return _concat_elements(
        _svg_element("path", d=path, transform="scale(0.1)", fill="none", **stroke),
        _svg_text(
            last_point["label"],
            **label_position,
            fill=label_colour,
            font_size=15,
            font_weight="bold",
        ),
    )


def _render_line_axes() -> Column:
    date_range = col("first_date"), col("last_date")
    ticks_by_style = {
        ChartStyle.RATE_LINES.value: rate_ticks(*date_range),
        ChartStyle.INDEX_LINES.value: index_ticks(*date_range),
        ChartStyle.GAP_LINE.value: month_ticks(*date_range, every=2),
    }

    def render_date_label(day: Column) -> Column:
        transform = format_string(
            "translate(%s %s) rotate(-90)",
            _format_px(_date_to_x(day) + 4),
            _format_px(col("floor_y") + 34),
        )
        return _svg_element("text", month_label(day), transform=transform)

    def render_grid_line(value: Column) -> Column:
        tick_text = _concat_elements(
            call_function("format_number", value, lit("0.######")),
            when(_is_gap_line(), "%"),
        )
        label = _svg_element(
            "text",
            tick_text,
            x=_LEFT - 8,
            y=_format_px(_value_to_y(value) + 4),
            text_anchor="end",
        )
        return _concat_elements(
            _render_horizontal_line(
                value, when(value == 0, "black").otherwise("gainsboro")
            ),
            label,
        )

    return _concat_elements(
        when(_is_gap_line(), _render_adjustment_band()),
        F.transform("grid", render_grid_line),
        F.transform(
            array_distinct(lookup_option(col("style"), ticks_by_style)),
            render_date_label,
        ),
    )


def _render_adjustment_band() -> Column:
    top = greatest(
        _value_to_y(lit(ADJUSTMENT_THRESHOLD_PCT)), col("panel_top") + _HEADROOM
    )
    bounds = {
        "x": _LEFT,
        "y": _format_px(top),
        "width": _RIGHT - _LEFT,
        "height": _format_px(col("floor_y") - top),
    }
    legend_entry = _render_legend_entry(
        col("series_count"), lit("Zona de reajuste"), lit(_BAND_COLOUR)
    )
    return _concat_elements(
        _svg_element("rect", **bounds, fill=_BAND_COLOUR), legend_entry
    )


def _render_panel_title() -> Column:
    title = nullif(col("panel"), lit(""))
    return _svg_text(
        title,
        x=(_LEFT + _RIGHT) // 2,
        y=_format_px(col("panel_top") + 16),
        font_size=18,
        font_weight="bold",
    )


def _render_legend() -> Column:
    """Render a visible series' legend entry, omitting the swatch if it has several colours (bars coloured by sign)."""
    colours = array_distinct("points.colour")
    legend_entry = _render_legend_entry(
        col("series_place"), col("series"), when(F.size(colours) == 1, colours[0])
    )
    return when(colours[0] != "none", legend_entry)


def _render_legend_entry(index: Column, name: Column, colour: Column) -> Column:
    left = _LEFT + index * (_RIGHT - _LEFT) / greatest("series_count", lit(4))
    swatch = _svg_element("circle", cx=_format_px(left), cy=115, r=7, fill=colour)
    return _concat_elements(
        swatch,
        _svg_text(
            name, x=_format_px(left + 13), y=120, text_anchor="start", font_size=14
        ),
    )


def _render_horizontal_line(value: Column, colour: Column | str) -> Column:
    y = _format_px(_value_to_y(value))
    return _svg_element("line", x1=_LEFT, x2=_RIGHT, y1=y, y2=y, stroke=colour)


def _value_to_y(value: Column) -> Column:
    return col("floor_y") - (value - col("floor_value")) * col("y_scale")


def _slot_to_x(slot: Column) -> Column:
    return (slot + 0.5) * col("slot_width") + _LEFT


def _date_to_x(day: Column) -> Column:
    return datediff(day, "first_date") * col("day_width") + _LEFT


def _format_px(pixels: Column) -> Column:
    """Format a coordinate as a string, rounded to a tenth of a pixel."""
    return (rint(pixels * 10) / 10).cast("string")


def _concat_elements(*parts: Column) -> Column:
    """Concatenate elements and arrays of elements, skipping nulls."""
    return concat_ws("", *parts)


def _svg_text(text: Column, **attributes: Column | str | float) -> Column:
    return _svg_element("text", escape_xml(text), **attributes)


def _svg_element(
    tag: str, content: Column | None = None, **attributes: Column | str | float
) -> Column:
    """Build an SVG element. The result is null, and so not rendered, if the content or any attribute is null."""
    parts, literal = [], f"<{tag}"
    for name, value in attributes.items():
        literal += f' {name.replace("_", "-")}="'
        if isinstance(value, Column):
            parts += [lit(literal), value]
            literal = '"'
        else:
            literal += f'{value}"'
    closing_parts = (
        [lit(f"{literal}/>")]
        if content is None
        else [lit(f"{literal}>"), content, lit(f"</{tag}>")]
    )
    return concat(*parts, *closing_parts)
