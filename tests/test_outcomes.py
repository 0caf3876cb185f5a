"""Tests for runs using manually maintained catalog files, outcome reasons and missed release catch-up."""

from __future__ import annotations

import json
from datetime import date, timedelta

from releasedesk.plans.daily_run import run_daily, format_summary_lines
from releasedesk.plans.outputs import OutputStore
from releasedesk.queries import runs
from tests import landed
from tests.landed import (
    LAST_MONTH,
    RUN_DAY_FETCH_TIME,
    RUN_DAY,
    make_monthly_points,
    add_row_ids,
    write_landing,
)
from tests.support import collect_sorted_rows

MARCH_PERIOD_LABEL = "Dados de março de 2025"


def test_unpublished_indicators_have_reasons_and_catalog_edits_take_effect(
    spark, folder, tmp_path
):
    pages = {
        "bank_calendar": landed.bank_calendar(
            ("Nota", "2025-04-16", MARCH_PERIOD_LABEL),
            ("Vaga", "2025-04-16", "sem mês"),
        ),
        "stats_calendar": landed.stats_calendar(("Preços", "16/04/2025", "3/2025")),
        "fuel_listing": landed.fuel_listing("15/04/2025"),
        "vehicle_home": landed.vehicle_home("16/04/2025"),
    }
    responses = {
        "1": None,
        "2": "[]",
        "3": landed.make_stats_payload(("1", "202503", "mensal")),
    }
    values_by_code = {"ok": [1.0], "null": [None], "faded": [1.0] + [None] * 60}
    data_dir = write_landing(
        tmp_path / "landed",
        site_pages=add_row_ids(
            [(kind, "Sul", RUN_DAY_FETCH_TIME, body) for kind, body in pages.items()]
        ),
        series_points=[
            *(
                point
                for code, values in values_by_code.items()
                for point in make_monthly_points(code, values)
            ),
            *make_monthly_points("old", [1.0], last=date(2025, 2, 1)),
            *make_monthly_points("new", [1.0], last=date(2025, 4, 1)),
        ],
        stats_payloads=add_row_ids(
            [(code, RUN_DAY_FETCH_TIME, body) for code, body in responses.items()]
        ),
        publication_log=[(RUN_DAY, "bank", "logged", True)],
    )

    def make_entry(name: str, code: str, **overrides: object) -> dict:
        report_kinds = {"chart_report": "paired", "text_report": "percent"}
        return {
            "event": "Nota",
            "indicator": name,
            "series_ids": [code],
            "series_labels": ["MoM"],
            **report_kinds,
            **overrides,
        }

    bank_cases = [
        (make_entry("twice", "ok"), "published", None),
        (make_entry("twice", "ok"), "already", "duplicate"),
        (make_entry("logged", "ok"), "already", "logged"),
        (make_entry("faded", "faded"), "published", None),
        (make_entry("unknown", "nowhere"), "no_data", "no_series"),
        (make_entry("mistyped", "ok", multiplier="mil"), "no_data", "no_series"),
        (make_entry("null", "null"), "no_data", "all_null"),
        (make_entry("old", "old"), "stale", "behind"),
        (make_entry("new", "new"), "stale", "ahead"),
        (make_entry("vague", "ok", event="Vaga"), "stale", "no_reference"),
        (make_entry("pie", "ok", chart_report="pie"), "error", "unknown_report"),
    ]

    def run_with_catalog(entries: list[dict]):
        stats_csv = "".join(
            f"{code},Preços,{code},v,p,tabela {code},s\n" for code in "123"
        )
        header = (
            "entry_id,event,table_code,variable_codes,request_path,indicator,subtitle\n"
        )
        (tmp_path / "stats_catalog.csv").write_text(header + stats_csv, "utf-8")
        (tmp_path / "survey_catalog.json").write_text("[]", "utf-8-sig")
        (tmp_path / "bank_catalog.json").write_text(
            json.dumps([{"entry_id": n, **e} for n, e in enumerate(entries)])
        )
        return run_daily(
            spark, data_dir, folder.path, RUN_DAY, catalog_dir=str(tmp_path)
        )

    result = run_with_catalog([entry for entry, *_ in bank_cases])
    assert [
        row[2:]
        for row in collect_sorted_rows(
            result.recorded, "publisher", "entry_id", "status", "reason"
        )
    ] == [
        *(tuple(outcome) for _, *outcome in bank_cases),
        *[("no_data", "other_day")] * 2,
        ("no_data", "not_fetched"),
        ("no_data", "no_rows"),
        ("error", "missing_measure"),
        ("error", "no_link"),
    ]
    assert list(format_summary_lines(spark, result))[5:] == [
        "error in bank, pie: unknown_report",
        "error in stats, tabela 3: missing_measure",
        "error in vehicle, Sul/veiculos: no_link",
    ]
    corrected_df = run_with_catalog([make_entry("pie", "ok")]).recorded.filter(
        "publisher = 'bank'"
    )
    assert collect_sorted_rows(corrected_df, "indicator", "status") == [
        ("pie", "published")
    ]


def test_catch_up_publishes_only_latest_release_exactly_once(spark, folder, tmp_path):
    release_days = {
        "missed": ["2025-03-10", "2025-04-10", "2025-04-30"],
        "due again": ["2025-04-10", "2025-04-16"],
        "logged late": ["2025-03-28"],
        "overtaken": ["2025-04-15"],
    }
    calendar = landed.bank_calendar(
        *(
            (name, day, MARCH_PERIOD_LABEL)
            for name in release_days
            for day in release_days[name]
        )
    )
    codes = {name: "new" if name == "overtaken" else "ok" for name in release_days}
    entries = [
        (name, name, "s", [code], ["MoM"], 1.0, False, "paired", "percent")
        for name, code in codes.items()
    ]
    data_dir = write_landing(
        tmp_path / "landed",
        site_pages=add_row_ids(
            [("bank_calendar", "Sul", RUN_DAY_FETCH_TIME, calendar)]
        ),
        bank_catalog=add_row_ids(entries),
        series_points=make_monthly_points("ok", [1.0])
        + make_monthly_points("new", [1.0, 2.0], last=date(2025, 4, 1)),
        publication_log=[
            (date(2025, 4, 9), "bank", "missed", True),
            (date(2025, 3, 31), None, "logged late", None),
        ],
    )

    def run_catch_up(day: date) -> list[tuple]:
        outcomes_df = runs.missed_release_catch_up(spark, data_dir, day, folder.path)
        return collect_sorted_rows(
            outcomes_df, "indicator", "reference_date", "days_late", "status"
        )

    assert run_catch_up(RUN_DAY) == [
        ("missed", LAST_MONTH, 6, "published"),
        ("overtaken", LAST_MONTH, 1, "stale"),
    ]
    next_day = RUN_DAY + timedelta(days=1)
    assert run_catch_up(next_day) == [
        ("due again", LAST_MONTH, 1, "published"),
        ("overtaken", LAST_MONTH, 2, "stale"),
    ]
    charted_df = (
        OutputStore(folder)
        .chart_points.read()
        .select("log_day", "indicator")
        .distinct()
    )
    assert collect_sorted_rows(charted_df) == [
        (RUN_DAY, "missed"),
        (next_day, "due again"),
    ]
