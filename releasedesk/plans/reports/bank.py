"""Central bank reports. Each catalog entry specifies its report kind in ``text_report``.

Each kind is a set of column expressions over the entry's frame, so all kinds are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    ifnull,
    inline,
    lit,
    transform,
    trunc,
    when,
)

from releasedesk.functions.frames import (
    ACCUMULATION_PERIODS,
    ANNUAL_LABEL,
    MONTHLY_LABEL,
    first_series_values,
    sum_between_dates,
    value_at_date,
)
from releasedesk.functions.numbers import percent_change
from releasedesk.functions.structs import struct_of
from releasedesk.functions.wording import (
    MISSING,
    lookup_option,
    direction_label,
    fill,
    fixed,
    trend_label,
    format_change,
)
from releasedesk.plans.reports.figures import labelled, with_figures
from releasedesk.plans.reports.posts import (
    format_change_sentences,
    format_post,
    rise_or_fall,
)
from releasedesk.sources.bank import ALL_DATES, build_bank_frames, pct_change_columns
from releasedesk.storage.folder import Folder
from releasedesk.storage.versioned import CsvSnapshot, PartitionedTable

TOTAL_LABEL = "Total"
MILLIONS_PER_TRILLION = 1_000_000

_DAYS_PER_LEAP_YEAR = 366
# The money stock is compared with December of these years.
_MONEY_BASE_YEARS = (2022, 2019)

_BALANCE_CAPTIONS = {
    "MoM_prim": "Resultado primário no mês",
    "YoY_prim": "Resultado primário em 12 meses",
    "MoM_int": "Juros nominais no mês",
    "YoY_int": "Juros nominais em 12 meses",
    MONTHLY_LABEL: "Saldo no mês",
    ANNUAL_LABEL: "Saldo em 12 meses",
}


@dataclass(frozen=True)
class ReportSpec:
    """Column expressions that define a report kind over the output of ``with_figures``.

    ``text`` appears between the post's heading and its source line. Figures are exposed either as named
    ``details`` columns or as ``lines``, an array with one struct per label. The report reads at most the
    latest ``depth`` dates, or all dates if ``depth`` is None.
    """

    symbol: str
    headline: Column
    text: Column
    details: Mapping[str, Column] = field(default_factory=dict)
    lines: Column | None = None
    depth: int | None = None


ReportKinds = Mapping[str, Callable[[], ReportSpec]]


def percent_report() -> ReportSpec:
    """Report monthly and twelve-month changes, computed from index levels for raw entries and used as is otherwise."""
    change_columns = pct_change_columns()
    mom, yoy = change_columns.values()
    details = change_columns | {
        "mom_direction": rise_or_fall(mom),
        "yoy_direction": rise_or_fall(yoy),
    }
    return ReportSpec(
        "📊",
        mom,
        format_change_sentences(mom, yoy),
        details,
        depth=ACCUMULATION_PERIODS,
    )


def rates_report() -> ReportSpec:
    """Report each rate with its monthly and twelve-month changes in basis points."""

    def build_rate_line(figure: Column) -> Column:
        label, rate = figure["label"], figure["value"]
        mom = (rate - figure["previous"]) * 100
        yoy = (rate - figure["twelve_back"]) * 100
        template = "{arrow} {label}: {rate:.2f%} ({mom:+.0f bps} no mês, {yoy:+.0f bps} em 12 meses)"
        line = fill(
            template,
            arrow=trend_label(mom, "🔺", "🔻", "▫️"),
            label=label,
            rate=rate,
            mom=mom,
            yoy=yoy,
        )
        return struct_of(
            label=label,
            rate=rate,
            mom_bps=mom,
            yoy_bps=yoy,
            mom_trend=trend_label(mom),
            yoy_trend=trend_label(yoy),
            line=line,
        )

    lines = transform("figures", build_rate_line)
    text = array_join(lines["line"], "\n")
    return ReportSpec(
        "🏦",
        labelled(TOTAL_LABEL)["value"],
        text,
        lines=lines,
        depth=ACCUMULATION_PERIODS,
    )


def credit_report() -> ReportSpec:
    """Report the total balance and each component with its percent change over one and twelve periods."""
    total = labelled(TOTAL_LABEL)["value"]

    def build_component_line(figure: Column) -> Column:
        label = figure["label"]
        balance = figure["value"]
        mom = figure["change_pct"]
        yoy = percent_change(balance, figure["twelve_back"])
        mom_direction = direction_label(mom, "Alta", "Baixa")
        yoy_direction = direction_label(yoy, "Alta", "Baixa")
        formatted_changes = {
            "mom": format_change(mom_direction, mom, decimals=2),
            "yoy": format_change(yoy_direction, yoy, decimals=2),
        }
        template = "• {label}: {balance:.2f bi} ({mom} no mês, {yoy} em 12 meses)"
        return struct_of(
            label=label,
            balance=balance,
            total=total,
            mom_pct=mom,
            yoy_pct=yoy,
            mom_direction=mom_direction,
            yoy_direction=yoy_direction,
            line=fill(template, label=label, balance=balance, **formatted_changes),
        )

    lines = transform(
        F.filter("figures", lambda figure: figure["label"] != TOTAL_LABEL),
        build_component_line,
    )
    text = fill(
        "Saldo total: {total:.2f bi}\n{lines}",
        total=total,
        lines=array_join(lines["line"], "\n"),
    )
    return ReportSpec("💳", total, text, lines=lines, depth=ACCUMULATION_PERIODS)


def balances_report(symbol: str, headline_label: str) -> ReportSpec:
    """Report each balance as a signed currency amount; zero counts as a deficit."""

    def build_balance_line(figure: Column) -> Column:
        amount = figure["value"]
        amount_text = concat(
            direction_label(amount, "+R$", "-R$"), fixed(F.abs(amount), 2), lit(" bi")
        )
        return struct_of(
            label=figure["label"],
            amount=amount,
            amount_text=ifnull(amount_text, lit(MISSING)),
        )

    def format_balance_line(line: Column) -> Column:
        label = line["label"]
        caption = ifnull(lookup_option(label, _BALANCE_CAPTIONS), label)
        return fill(
            "• {caption}: {amount}", caption=caption, amount=line["amount_text"]
        )

    lines = transform("figures", build_balance_line)
    text = array_join(transform(lines, format_balance_line), "\n")
    return ReportSpec(
        symbol, labelled(headline_label)["value"], text, lines=lines, depth=1
    )


def flow_report() -> ReportSpec:
    """Report a daily flow's totals for its latest calendar month and the trailing twelve months."""
    flow = first_series_values()
    last_date = col("last_date")
    month_start = trunc(last_date, "month")
    month_total, year_total = (
        sum_between_dates(flow, start, last_date)
        for start in (month_start, add_months(month_start, -11))
    )

    def get_flow_direction(total: Column) -> Column:
        return direction_label(total, "entrada", "saída")

    def format_flow_line(period_label: str, total: Column) -> Column:
        template = f"{{light}} {period_label}: {{way}} de US$ {{size:.2f bi}}."
        return fill(
            template,
            light=direction_label(total, "🟢", "🔴"),
            way=get_flow_direction(total),
            size=F.abs(total),
        )

    details = {
        "month_total": month_total,
        "total_12": year_total,
        "month_direction": get_flow_direction(month_total),
        "direction_12": get_flow_direction(year_total),
    }
    text = concat_ws(
        "\n",
        format_flow_line("No mês", month_total),
        format_flow_line("Em 12 meses", year_total),
    )
    return ReportSpec("💱", month_total, text, details, depth=_DAYS_PER_LEAP_YEAR)


def money_report() -> ReportSpec:
    """Report the money stock and its percent change from the previous period, a year earlier and each base year."""
    money_stock = get("figures", 0)
    latest_value = money_stock["value"]

    def pct_change_since(date_expr: str) -> Column:
        return percent_change(
            latest_value, value_at_date(first_series_values(), expr(date_expr))
        )

    figures = {
        "trillions": latest_value / MILLIONS_PER_TRILLION,
        "mom_pct": money_stock["change_pct"],
        "yoy_pct": pct_change_since("add_months(last_date, -12)"),
        **{
            f"since_{year}_pct": pct_change_since(f"DATE '{year}-12-01'")
            for year in _MONEY_BASE_YEARS
        },
    }
    line_templates = [
        "Estoque em R$: {trillions:.2f trilhões}",
        "• No mês: {mom_pct:+.2f%}",
        "• Em um ano: {yoy_pct:+.2f%}",
        *(
            f"• Desde dezembro de {year}: {{since_{year}_pct:+.2f%}}"
            for year in _MONEY_BASE_YEARS
        ),
    ]
    return ReportSpec(
        "💰", figures["mom_pct"], fill("\n".join(line_templates), **figures), figures
    )


REPORT_KINDS: ReportKinds = {
    "fiscal": lambda: balances_report("🏛️", headline_label="MoM_prim"),
    "percent": percent_report,
    "external": lambda: balances_report("🌎", headline_label=MONTHLY_LABEL),
    "money": money_report,
    "credit": credit_report,
    "rates": rates_report,
    "flow": flow_report,
}


@cache
def _get_cached_report_spec(build: Callable[[], ReportSpec]) -> ReportSpec:
    """Build and cache a report spec. Its expressions are not bound to a DataFrame, so they can be reused."""
    return build()


def report_depth(kinds: ReportKinds = REPORT_KINDS) -> Column:
    """Return the number of most recent dates an entry's report reads, or null for an unknown kind."""
    return lookup_option(
        col("text_report"),
        {
            name: _get_cached_report_spec(build).depth or ALL_DATES
            for name, build in kinds.items()
        },
    )


def build_detailed_report(
    catalog: DataFrame, points: DataFrame, kind: str, *compatible_kinds: str
) -> DataFrame:
    """Return the ``lines`` if defined, otherwise ``details`` and ``body``, for entries of the given kinds."""
    spec = _get_cached_report_spec(REPORT_KINDS[kind])
    entries = catalog.filter(col("text_report").isin(kind, *compatible_kinds))
    frames = with_figures(build_bank_frames(entries, points, spec.depth))
    if spec.lines is not None:
        lines = frames.select("entry_id", "last_date", inline(spec.lines))
        return lines.selectExpr("entry_id", "label", "* EXCEPT (entry_id, label)")
    body = format_post("bank", lit(spec.symbol), col("indicator"), spec.text)
    return frames.withColumns({**spec.details, "body": body}).select(
        "entry_id", "last_date", *spec.details, "body"
    )


def with_reports(frames: DataFrame, kinds: ReportKinds = REPORT_KINDS) -> DataFrame:
    """Add ``last_date``, ``headline`` and ``body``; the body is null unless the entry's kind is in ``kinds``.

    To add a kind, pass ``{**REPORT_KINDS, name: function}`` with a function that returns its ``ReportSpec``.
    """
    kind = col("text_report")
    indicator = col("indicator")
    specs = {name: _get_cached_report_spec(build) for name, build in kinds.items()}

    def lookup_spec_field(field_name: str) -> Column:
        return lookup_option(
            kind, {name: getattr(spec, field_name) for name, spec in specs.items()}
        )

    body = when(
        kind.isin(*kinds),
        format_post(
            "bank", lookup_spec_field("symbol"), indicator, lookup_spec_field("text")
        ),
    )
    return with_figures(frames).withColumns(
        {"headline": lookup_spec_field("headline").cast("double"), "body": body}
    )


def find_unknown_kind_entries(
    catalog: DataFrame, kinds: ReportKinds = REPORT_KINDS
) -> DataFrame:
    """Return entries that have no report because their kind is null or unregistered."""
    kind = col("text_report")
    return catalog.filter(kind.isNull() | ~kind.isin(*kinds)).select(
        "entry_id", "indicator", "text_report"
    )


def reports_table(folder: Folder) -> PartitionedTable:
    schema = "entry_id BIGINT, indicator STRING, text_report STRING, last_date DATE, headline DOUBLE, body STRING"
    return PartitionedTable(folder, schema, part_by="text_report")


def unknown_kinds_snapshot(folder: Folder) -> CsvSnapshot:
    return CsvSnapshot(folder, "entry_id BIGINT, indicator STRING, text_report STRING")
