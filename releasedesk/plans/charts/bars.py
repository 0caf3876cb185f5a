"""Bar charts. Each has one function that builds its rows and one that converts them to chart points.

All take frames and pass their other columns through, so each chart is built without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    get,
    last_day,
    least,
    lit,
    size,
    trunc,
    when,
)

from releasedesk.functions.dates import month_label
from releasedesk.functions.frames import (
    FRAME_COLUMNS,
    MONTHLY_LABEL,
    first_series_values,
    last_date,
    sum_between_dates,
    get_series_values,
)
from releasedesk.functions.wording import lookup_option, fixed
from releasedesk.operators.frames import explode_dates, limit_to_latest_dates
from releasedesk.plans.charts.points import (
    BAR_MONTHS,
    Mark,
    ChartStyle,
    to_chart_points,
    bar_mark,
    sign_colour,
)
from releasedesk.plans.reports.bank import MILLIONS_PER_TRILLION, TOTAL_LABEL
from releasedesk.sources.bank import get_pct_change_rows
from releasedesk.sources.crime import SCOPES

SIGNED_MONTHS = 24
VEHICLE_MONTHS = 12
# Exceeds the days in the charted months, so an earlier date is retained if the history starts before them.
FLOW_DAYS = BAR_MONTHS * 31
MONEY_FIRST_YEAR = 2019

# Labels of the lower and upper stacked components for each credit chart type.
CREDIT_COMPONENTS = {
    "borrowers": ("Pessoa Física", "Pessoa Jurídica"),
    "funding": ("Livre", "Direcionado"),
}

_FISCAL_PANELS = {"MoM": "No mês", "YoY": "Soma de 12 meses"}
_VEHICLE_BARS = {
    "produced": "Produção",
    "exported": "Exportação",
    "domestic": "Licenciamento Nacionais",
    "imported": "Licenciamento Importados",
}

# Fiscal bars up to this size are too small to fit a label, so it is placed on the axis.
_SMALL_FISCAL_BAR = 10
# Balances below this magnitude are labelled as zero to avoid showing -0.00.
_NEAR_ZERO_BALANCE = 0.01


def _get_monthly_rows(frames: DataFrame, months: int, **values: Column) -> DataFrame:
    df = explode_dates(frames, months, **values).drop("back")
    return df.select(
        *(name for name in df.columns if name not in values), _month_label(), *values
    )


def _month_label() -> Column:
    return month_label(col("obs_date")).alias("month_label")


def build_fiscal_stacked_bars(frames: DataFrame) -> DataFrame:
    """Build primary result and interest bars from each panel's first two series labelled ``<panel>_...``.

    Interest is a cost, so its bar extends down from the end of a primary deficit, or from zero for a surplus.
    """
    panels = (
        frames.withColumn("panel", explode(lit(list(_FISCAL_PANELS))))
        .withColumn(
            "series", expr("filter(series, s -> startswith(s.label, panel || '_'))")
        )
        .filter("size(series) > 0")
    )
    values = {
        "primary_value": first_series_values(),
        "interest_value": get("series.obs_values", 1),
    }
    return _get_monthly_rows(panels, BAR_MONTHS, **values).selectExpr(
        "*",
        "if(primary_value > 0, 0, primary_value) AS interest_base",
        f"if(abs(primary_value) > {_SMALL_FISCAL_BAR}, primary_value, 0) AS primary_label_y",
        f"if(abs(interest_value) > {_SMALL_FISCAL_BAR}, interest_base + interest_value, 0) AS interest_label_y",
    )


def fiscal_points(frames: DataFrame) -> DataFrame:
    primary = bar_mark(
        "Resultado primário",
        "primary_value",
        1,
        colour="skyblue",
        label_y=col("primary_label_y"),
    )
    interest_position = {
        "base": col("interest_base"),
        "label_y": col("interest_label_y"),
    }
    interest = bar_mark(
        "Juros nominais", "interest_value", 1, colour="salmon", **interest_position
    )
    bars_df = build_fiscal_stacked_bars(frames).withColumn(
        "panel", lookup_option(col("panel"), _FISCAL_PANELS)
    )
    return to_chart_points(bars_df, ChartStyle.STACKED_BARS, [primary, interest])


def build_paired_bars(frames: DataFrame) -> DataFrame:
    """Return ``mom_pct`` and ``yoy_pct`` for the latest months, numbered oldest first. Requires ``is_raw``."""
    with_bar_count = frames.withColumn(
        "bar_count", least(size("dates"), lit(BAR_MONTHS))
    )
    monthly_df = get_pct_change_rows(with_bar_count, BAR_MONTHS).select(
        "*", _month_label()
    )
    return monthly_df.withColumn("bar_no", expr("bar_count - 1 - back")).drop(
        "bar_count", "back"
    )


def paired_points(frames: DataFrame) -> DataFrame:
    marks = [
        bar_mark("% no mês", "mom_pct", 2),
        bar_mark("% em 12 meses", "yoy_pct", 2),
    ]
    return to_chart_points(build_paired_bars(frames), ChartStyle.GROUPED_BARS, marks)


def build_flow_bars(frames: DataFrame) -> DataFrame:
    """Sum the first series for each of the frame's latest calendar months, including months with no data."""
    first_month = f"greatest(trunc(element_at(dates, -1), 'month'), add_months(last_month, {1 - BAR_MONTHS}))"
    monthly_df = (
        limit_to_latest_dates(frames, FLOW_DAYS)
        .withColumns(
            {"through_date": last_date(), "last_month": trunc(last_date(), "month")}
        )
        .withColumn(
            "month",
            expr(f"explode(sequence({first_month}, last_month, INTERVAL 1 MONTH))"),
        )
        .withColumn("month_end", last_day("month"))
        .withColumn(
            "month_total",
            sum_between_dates(first_series_values(), col("month"), col("month_end")),
        )
    )
    return monthly_df.withColumn("colour", sign_colour(col("month_total"))).drop(
        "month", "last_month", *FRAME_COLUMNS
    )


def flow_points(frames: DataFrame) -> DataFrame:
    monthly_df = build_flow_bars(frames).withColumnRenamed("month_end", "obs_date")
    return to_chart_points(
        monthly_df,
        ChartStyle.STACKED_BARS,
        [bar_mark("Fluxo no mês", "month_total", 2, colour=col("colour"))],
    )


def build_signed_bars(frames: DataFrame) -> DataFrame:
    """Return the monthly balance for each frame's latest dates, dropping entries with no ``MONTHLY_LABEL`` series."""
    balances = frames.filter(array_contains("series.label", MONTHLY_LABEL))
    value = col("bar_value")
    return _get_monthly_rows(
        balances, SIGNED_MONTHS, bar_value=get_series_values(MONTHLY_LABEL)
    ).withColumns(
        {
            "shown_value": when(F.abs(value) < _NEAR_ZERO_BALANCE, 0.0).otherwise(
                value
            ),
            "colour": sign_colour(value),
        }
    )


def signed_points(frames: DataFrame) -> DataFrame:
    mark = Mark(
        "Saldo no mês",
        col("bar_value"),
        fixed(col("shown_value"), 2),
        colour=col("colour"),
    )
    return to_chart_points(build_signed_bars(frames), ChartStyle.STACKED_BARS, [mark])


def credit_component_label(level: int) -> Column:
    """Return the label of a credit entry's lower (0) or upper (1) component."""
    return lookup_option(
        col("chart_report"),
        {kind: labels[level] for kind, labels in CREDIT_COMPONENTS.items()},
    )


def build_credit_stacked_bars(frames: DataFrame) -> DataFrame:
    """Build two stacked components with centred labels, plus the total as reported by the bank."""
    lower, upper, total = (
        get_series_values(label)
        for label in (credit_component_label(0), credit_component_label(1), TOTAL_LABEL)
    )
    return _get_monthly_rows(
        frames, BAR_MONTHS, lower_value=lower, upper_value=upper, total=total
    ).selectExpr(
        "*",
        "lower_value / 2 AS lower_label_y",
        "lower_value + upper_value / 2 AS upper_label_y",
    )


def credit_points(frames: DataFrame) -> DataFrame:
    lower = col("lower_value")
    marks = [
        bar_mark(
            credit_component_label(0),
            "lower_value",
            1,
            colour="skyblue",
            label_y=col("lower_label_y"),
        ),
        bar_mark(
            credit_component_label(1),
            "upper_value",
            1,
            colour="salmon",
            label_y=col("upper_label_y"),
            base=lower,
        ),
        bar_mark(
            TOTAL_LABEL, "total", 1, colour="none", label_y=lower + col("upper_value")
        ),
    ]
    return to_chart_points(
        build_credit_stacked_bars(frames), ChartStyle.STACKED_BARS, marks
    )


def build_year_end_money_bars(frames: DataFrame) -> DataFrame:
    """Return the money stock at each year end, labelling the final year with its latest available month."""
    years_expr = f"array_distinct(transform(filter(dates, day -> year(day) >= {MONEY_FIRST_YEAR}), day -> year(day)))"
    return (
        frames.filter(array_contains("series.label", MONTHLY_LABEL))
        .withColumns(
            {
                "stock": get_series_values(MONTHLY_LABEL),
                "reached": last_date(),
                "years": expr(years_expr),
            }
        )
        .withColumn(
            "year", expr("explode(sequence(array_min(years), array_max(years)))")
        )
        .selectExpr(
            "* EXCEPT (dates, series, stock, reached, years, year)",
            "make_date(year, 12, 31) AS year_end",
            f"""get(filter(stock, (level, i) -> level IS NOT NULL AND year(dates[i]) = year), 0)
                / {MILLIONS_PER_TRILLION} AS trillions""",
            "if(year = year(reached), date_format(reached, 'MMM/yyyy'), string(year)) AS tick_label",
        )
    )


def money_points(frames: DataFrame) -> DataFrame:
    yearly_df = build_year_end_money_bars(frames).withColumnRenamed(
        "year_end", "obs_date"
    )
    return to_chart_points(
        yearly_df, ChartStyle.STACKED_BARS, [bar_mark("Trilhões de R$", "trillions", 2)]
    )


def build_vehicle_bars(frames: DataFrame) -> DataFrame:
    """Return twelve months of vehicle production, exports and registrations, in thousands."""
    monthly_df = _get_monthly_rows(
        frames,
        VEHICLE_MONTHS,
        **{name: get_series_values(label) for name, label in _VEHICLE_BARS.items()},
    )
    return monthly_df.withColumns({name: col(name) / 1000 for name in _VEHICLE_BARS})


def vehicle_points(frames: DataFrame) -> DataFrame:
    marks = [bar_mark(label, name, 0) for name, label in _VEHICLE_BARS.items()]
    return to_chart_points(build_vehicle_bars(frames), ChartStyle.GROUPED_BARS, marks)


def robbery_points(frames: DataFrame) -> DataFrame:
    monthly_df = explode_dates(
        frames, BAR_MONTHS, **{scope: get_series_values(scope) for scope in SCOPES}
    )
    return to_chart_points(
        monthly_df,
        ChartStyle.GROUPED_BARS,
        [bar_mark(scope.capitalize(), scope, 0) for scope in SCOPES],
    )
