"""A small landing directory of mostly edge-case rows that covers every status.

All data is synthetic, including the deliberately malformed pages and payloads.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

from tests import landed
from tests.landed import (
    EARLIER_FETCH_TIME,
    RUN_DAY_FETCH_TIME,
    ROBBERY,
    RUN_DAY,
    WORKBOOK_LINK_TEXT,
    make_monthly_points,
    make_month_starts,
    add_row_ids,
    make_weekdays,
)

FEBRUARY = date(2025, 2, 1)
# An indicator name that collides across the survey, statistics and bank publishers.
CONFLICTING_NAME = "Confiança & Cia"
SPECIAL_CHARS_NAME = ' Nome, com "aspas"\ne quebra '

_TODAY, _MARCH = (
    "2025-04-16T08:30:00",
    "<p>Dados de MAR&#199;O&nbsp;de 2025, desde julho de 2021</p>",
)


def write_edge_case_landing(data_dir: Path) -> str:
    return landed.write_landing(
        data_dir,
        bank_catalog=add_row_ids(_make_bank_entries()),
        survey_catalog=add_row_ids(_make_survey_entries()),
        stats_catalog=add_row_ids(_make_stats_entries()),
        site_pages=add_row_ids(_make_calendars() + _make_area_pages()),
        series_points=_make_series_points(),
        stats_payloads=add_row_ids(_make_stats_payloads()),
        survey_pages=add_row_ids(_make_survey_pages()),
        fuel_pages=add_row_ids(_make_fuel_pages()),
        fuel_gap=_make_fuel_history(),
        vehicle_sheets=_make_workbooks(),
        crime_payloads=add_row_ids(_make_crime_payloads()),
        publication_log=_make_publication_log(),
    )


def _make_oscillating_values(count: int, baseline: float) -> list[float]:
    return [
        round(baseline * (1 + step / 50 + math.sin(step) / 10), 3)
        for step in range(count)
    ]


def _make_series_points() -> list[tuple]:
    points = [
        *make_monthly_points("long", _make_oscillating_values(80, 4e6)),
        *make_monthly_points("long", [1.0, 2.0, 3.0], at=EARLIER_FETCH_TIME),
        *make_monthly_points("level", _make_oscillating_values(40, 100)),
        *make_monthly_points("level", [7.0], last=FEBRUARY, at=EARLIER_FETCH_TIME),
        *make_monthly_points(
            "signs",
            [value - 120 for value in _make_oscillating_values(30, 100)]
            + [0.0, -0.004, 0.125],
        ),
        *make_monthly_points(
            "holes", [1.0, None, math.nan, 4.0, math.inf, 0.0, 2.0] * 4
        ),
        *make_monthly_points("holes", [9.0] * 5, at=EARLIER_FETCH_TIME),
        *make_monthly_points("cancels", [0.1, 0.2, -0.3] * 9),
        *make_monthly_points("behind", _make_oscillating_values(26, 10), last=FEBRUARY),
        *make_monthly_points(
            "ended", _make_oscillating_values(14, 50), last=date(2018, 6, 1)
        ),
        *make_monthly_points("nulls", [None, math.nan]),
        *[
            ("sparse", month, 2.5, RUN_DAY_FETCH_TIME)
            for month in make_month_starts(90)[::17]
        ],
        *[
            ("daily", day, (-1) ** i * (i % 7) * 1.5, RUN_DAY_FETCH_TIME)
            for i, day in enumerate(make_weekdays(450))
            if day.month != 9
        ],
        *[
            (
                "daily",
                RUN_DAY,
                float(poll // 2),
                RUN_DAY_FETCH_TIME + timedelta(minutes=20 * poll),
            )
            for poll in range(1, 9)
        ],
        *[
            ("leap", day, 10.0 + day.year % 10, EARLIER_FETCH_TIME)
            for day in (date(2023, 2, 28), date(2024, 2, 29))
        ],
    ]
    return points + points[::9]


def _make_bank_entries() -> list[tuple]:
    def make_entry(
        name,
        codes,
        labels,
        chart_type,
        text_type,
        multiplier=1.0,
        raw=False,
        event="Nota",
    ):
        return (
            event,
            name,
            "sub",
            codes,
            labels,
            multiplier,
            raw,
            chart_type,
            text_type,
        )

    fiscal_labels = ["MoM_prim", "YoY_prim", "MoM_int", "YoY_int"]
    borrower_labels = ["Total", "Pessoa Jurídica", "Pessoa Física"]
    return [
        make_entry(
            "Fiscal",
            ["signs", "level", "holes", "long"],
            fiscal_labels,
            "stack",
            "fiscal",
            -1.0,
        ),
        make_entry(
            "Fiscal parcial",
            ["level", "sparse"],
            ["YoY_int", "Outro"],
            "stack",
            "fiscal",
        ),
        make_entry(
            "Atividade",
            ["level", "level"],
            ["MoM", "YoY"],
            "paired",
            "percent",
            raw=True,
        ),
        make_entry(
            "Atividade",
            ["signs", "holes"],
            ["MoM", "YoY"],
            "paired",
            "percent",
            None,
            None,
        ),
        make_entry(
            "Soma zero",
            ["holes", "cancels"],
            ["MoM", "YoY"],
            "paired",
            "percent",
            math.nan,
            True,
        ),
        make_entry(
            "Externo <&>", ["signs", "sparse"], ["MoM", "YoY"], "signed", "external"
        ),
        make_entry("Externo sem mês", ["signs"], ["YoY"], "signed", "external"),
        make_entry("Moeda", ["long"], ["MoM"], "yearly", "money"),
        make_entry(
            "Moeda esparsa",
            ["level", "sparse", "long"],
            ["Outro", "MoM", "Longo"],
            "yearly",
            "money",
        ),
        make_entry("Moeda antiga", ["ended"], ["MoM"], "yearly", "money"),
        make_entry("Moeda bissexta", ["leap"], ["MoM"], "yearly", "money"),
        make_entry(
            "Crédito",
            ["long", "level", "behind"],
            borrower_labels,
            "borrowers",
            "credit",
            0.001,
        ),
        make_entry(
            "Crédito livre",
            ["level", "holes", "signs", "long"],
            ["Livre", None, "Livre"],
            "funding",
            "credit",
        ),
        make_entry(
            "Juros", ["long", "holes", "ended"], borrower_labels, "lines", "rates", 1e-6
        ),
        make_entry(
            "Fluxo", ["daily"], ["Saldo"], "flow", "flow", event="Fluxo Cambial do Sul"
        ),
        make_entry(
            "Fluxo misto",
            [None, "ended", "daily"],
            ["x", "Saldo", "Dia"],
            "flow",
            "flow",
        ),
        make_entry("Atrasado", ["behind"], ["MoM"], "paired", "percent"),
        make_entry("Vazio", ["nulls"], ["MoM"], "paired", "percent"),
        make_entry(
            "Desconhecido", ["level", "missing"], ["MoM", "YoY"], "paired", "percent"
        ),
        make_entry("Sem listas", None, ["MoM"], "paired", "percent"),
        make_entry("Sem tipo", ["level"], ["MoM"], "gap", None),
        make_entry(
            "Sem período", ["level"], ["MoM"], "paired", "percent", event="Aviso"
        ),
        make_entry("Sem evento", [], [], "paired", "percent", event=None),
        make_entry(None, ["level"], ["MoM"], "paired", "percent"),
        make_entry(SPECIAL_CHARS_NAME, ["level"], ["MoM"], "paired", "percent"),
        make_entry(CONFLICTING_NAME, ["behind"], ["MoM"], "paired", "percent"),
    ]


def _make_calendars() -> list[tuple]:
    bank_calendar = landed.bank_calendar(
        ("Nota", _TODAY, _MARCH),
        ("Nota", _TODAY, "fevereiro de 2025"),
        ("Nota", "2025-03-20", "Fevereiro\n de 2025"),
        ("Nota", "2025-02-30", _MARCH),
        ("Aviso", _TODAY, None),
        ("Estatísticas do setor externo do Sul", "2025-04-12", _MARCH),
        ("Estatísticas do setor externo do Sul", "2025-04-16", ""),
        (None, _TODAY, _MARCH),
        ("Sem data", None, _MARCH),
    )
    survey_events = [
        (f"{name} - Março/2025", "16/04/2025", "8h")
        for name in ("Confiança &amp; Cia", "Largura", "Atrasada")
    ]
    survey_events += [
        ("Diária Abril/2025 (prévia de Maio/2025) -", "16/04/2025", ""),
        ("Lida - março/2025", "16/04/2025", "9"),
        ("Atrasada - Fevereiro/2025", "31/04/2025", "8h"),
        ("Só no calendário Maio/2025", "02/06/2025", "10:15"),
    ]
    stats_events = [
        (name, "16/04/2025", "3/2025")
        for name in ("Preços", "Metade", "Velha", "Quebrada", " Confiança ")
    ]
    stats_events += [
        ("Preços", "14/03/2025", "02/2025"),
        ("Preços", "15/05/2025", "13/2025"),
    ]
    return [
        (
            "bank_calendar",
            "Sul",
            RUN_DAY_FETCH_TIME,
            landed.bank_calendar(("Perdida", _TODAY, _MARCH)),
        ),
        ("bank_calendar", "Sul", RUN_DAY_FETCH_TIME, bank_calendar),
        ("bank_calendar", "Sul", RUN_DAY_FETCH_TIME + timedelta(hours=1), None),
        (
            "bank_calendar",
            "Sul",
            EARLIER_FETCH_TIME,
            landed.bank_calendar(("Nota", "2025-03-20", _MARCH)),
        ),
        ("bank_calendar", "Cópia", RUN_DAY_FETCH_TIME, bank_calendar),
        (
            "bank_calendar",
            "Cortada",
            RUN_DAY_FETCH_TIME,
            landed.bank_calendar(("Cortada", _TODAY, _MARCH), ("b", "c", "d"))[:-9],
        ),
        ("bank_calendar", "Vazia", RUN_DAY_FETCH_TIME, '{"conteudo": []}'),
        (
            "survey_calendar",
            "Sul",
            RUN_DAY_FETCH_TIME,
            landed.survey_calendar(*survey_events),
        ),
        (
            "survey_calendar",
            "Erro",
            RUN_DAY_FETCH_TIME,
            landed.make_html_page("<p>503</p>"),
        ),
        (
            "stats_calendar",
            "Sul",
            RUN_DAY_FETCH_TIME,
            landed.stats_calendar(*stats_events),
        ),
        ("stats_calendar", "Erro", RUN_DAY_FETCH_TIME, ""),
        ("other_kind", "Sul", RUN_DAY_FETCH_TIME, None),
    ]


def _make_area_pages() -> list[tuple]:
    run_day_page = landed.vehicle_home(
        "Protocolo 112/03/20251", "Balanço: <b>16/04/2025</b>, depois 31/02/2025"
    )
    linked_areas = ("Velha", "Estreita", "Feita", "Sem")
    link_pages = {
        area: landed.vehicle_links((WORKBOOK_LINK_TEXT, f"{area}.xlsm"))
        for area in linked_areas
    }
    link_pages["Sul"] = landed.vehicle_links(
        (WORKBOOK_LINK_TEXT, "Velha.xlsm"),
        ("Tratores", "t"),
        (WORKBOOK_LINK_TEXT, "a&amp;b.xlsm"),
    )
    link_pages["Depois"] = link_pages["Sul"]
    titles_by_area = dict.fromkeys(
        ("Sul", "Curta", "Parada", "Metade", "Nova"),
        ["Paridade - x - 16/04/2025", "15/04/2025"],
    )
    titles_by_area |= {
        "Ontem": ["15/04/2025", "16/04/2025"],
        "Errada": ["Paridade - 31/04/2025"],
        "Vazia": [],
    }
    return [
        *[
            ("vehicle_home", area, RUN_DAY_FETCH_TIME, run_day_page)
            for area in ("Sul", "Velha", "Estreita", "Feita", "Sem", "Sem link")
        ],
        (
            "vehicle_home",
            "Depois",
            RUN_DAY_FETCH_TIME,
            landed.vehicle_home("31/04/2025", "16/04/2025"),
        ),
        *[
            ("vehicle_links", area, RUN_DAY_FETCH_TIME, body)
            for area, body in link_pages.items()
        ],
        (
            "vehicle_links",
            "Erro",
            RUN_DAY_FETCH_TIME,
            landed.make_html_page("<p>404</p>"),
        ),
        *[
            ("fuel_listing", area, RUN_DAY_FETCH_TIME, landed.fuel_listing(*titles))
            for area, titles in titles_by_area.items()
        ],
    ]


def _make_survey_entries() -> list[tuple]:
    def make_entry(event, codes, labels, emojis="🧵"):
        return (event, codes, labels, f"Gráfico {event}", "sub", emojis)

    return [
        make_entry(CONFLICTING_NAME, ["a", None, "b"], ["Síntese", None]),
        make_entry(CONFLICTING_NAME, ["a", "b"], ["Um", "Um"]),
        make_entry("Largura", ["a", "b"], ["Só um"]),
        make_entry("Atrasada", ["old"], ["Síntese"]),
        make_entry("Diária  (prévia de )", ["day"], ["Síntese"]),
        make_entry("Sem rótulos", ["narrow"], []),
        make_entry("Incompleta", ["a", "b"], ["Um", "Dois"], emojis=""),
        make_entry("Sem listas", None, None),
    ]


def _make_survey_pages() -> list[tuple]:
    def make_rows(count, last_month, num_columns):
        observations = zip(
            make_month_starts(count, last_month), _make_oscillating_values(count, 90)
        )
        return [
            [f"{month:%m/%Y}", *[str(value)] * num_columns]
            for month, value in observations
        ]

    monthly_rows = [
        ["Data", "a", "b"],
        *make_rows(70, landed.LAST_MONTH, 2),
        ["02/2025", " <b>101.5</b>&nbsp;", "97,5"],
    ]
    monthly_rows += [["01/2015", "..."], ["Fonte: sondagem"], [], ["13/2024", "1", "2"]]
    daily_rows = [
        ["Data", "d"],
        ["01/04/2025", "0"],
        ["31/03/2025", "-2"],
        ["04/2025", "3"],
    ]
    return [
        ("a,b", RUN_DAY_FETCH_TIME, landed.make_survey_page(*monthly_rows)),
        (
            "a,b",
            EARLIER_FETCH_TIME,
            landed.make_survey_page(["Data", "a", "b"], ["03/2025", "1", "1"]),
        ),
        (
            "old",
            RUN_DAY_FETCH_TIME,
            landed.make_survey_page(["Data", "o"], *make_rows(5, FEBRUARY, 1)),
        ),
        ("day", RUN_DAY_FETCH_TIME, landed.make_survey_page(*daily_rows)),
        ("narrow", RUN_DAY_FETCH_TIME, landed.make_survey_page(["Data"], ["03/2025"])),
        ("gone", RUN_DAY_FETCH_TIME, landed.make_html_page("<p>Sessão expirada</p>")),
    ]


def _make_stats_entries() -> list[tuple]:
    def make_entry(event, table, indicator, subtitle='com "aspas", e vírgula'):
        return (event, table, "63,2265", "n1/all", indicator, subtitle)

    return [
        make_entry("Preços", "01", "Inflação"),
        make_entry("Preços", "01", "Inflação"),
        make_entry("Preços", "01", "Sem subtítulo", None),
        make_entry("Confiança", "01", CONFLICTING_NAME),
        make_entry("Metade", "02", "Só mensal"),
        make_entry("Velha", "03", "Velha"),
        make_entry("Quebrada", "04", "Quebrada"),
        make_entry("", "01", "Sem evento"),
    ]


def _make_stats_payloads() -> list[tuple]:
    def make_records(label, values, last_month=landed.LAST_MONTH):
        return [
            (str(value), f"{month:%Y%m}", label)
            for month, value in zip(make_month_starts(len(values), last_month), values)
        ]

    monthly_records = make_records(
        "Variação MENSAL", [*_make_oscillating_values(14, 1), "...", " +0.125 ", -0.3]
    )
    annual_records = make_records(
        "Mês / mesmo mês do ANO ANTERIOR", _make_oscillating_values(17, 5)
    ) + make_records("Variação em 12 meses", _make_oscillating_values(17, 7))
    edge_case_records = [
        ("9", "202503", "Variação MENSAL"),
        ("1", "202513", "x"),
        ("1", "20251", "x"),
        ("0,5", "202503", "x"),
    ]
    full_payload = landed.make_stats_payload(
        *monthly_records, *annual_records, *edge_case_records, ("1", "202503", None)
    )
    return [
        ("01", RUN_DAY_FETCH_TIME, full_payload),
        ("01", RUN_DAY_FETCH_TIME + timedelta(hours=2), None),
        (
            "02",
            RUN_DAY_FETCH_TIME,
            landed.make_stats_payload(
                *make_records("No mês", [0, 0]), *make_records("Peso", [1, 2])
            ),
        ),
        (
            "03",
            RUN_DAY_FETCH_TIME,
            landed.make_stats_payload(
                *make_records("mensal", [1], FEBRUARY),
                *make_records("12 meses", [2], FEBRUARY),
            ),
        ),
        ("04", EARLIER_FETCH_TIME, full_payload),
        ("04", RUN_DAY_FETCH_TIME, full_payload[:400]),
        ("05", RUN_DAY_FETCH_TIME, landed.make_stats_payload()),
        ("06", RUN_DAY_FETCH_TIME, '{"erro": "limite"}'),
    ]


def _make_fuel_history() -> list[tuple]:
    def make_rows(area, days):
        return [
            (area, day, -20.0 + round(8 * math.sin(i / 9)), -0.5, i % 11 - 7.9, 0.25)
            for i, day in enumerate(days)
        ]

    yesterday = RUN_DAY - timedelta(days=1)
    history = make_rows(
        "Sul", [day for day in make_weekdays(300, yesterday) if day.day != 7]
    )
    history[5:8] = [
        (*row[:3], missing_value, *row[4:])
        for row, missing_value in zip(history[5:8], (None, math.nan, -math.inf))
    ]
    short_history_areas = ("Curta", "Parada", "Metade", ' Vila, "Alta"')
    short_history_rows = [
        row
        for area in short_history_areas
        for row in make_rows(area, make_weekdays(6, yesterday))
    ]
    return history + short_history_rows + make_rows("Futura", [date(2025, 5, 2)])


def _make_fuel_pages() -> list[tuple]:
    valid_page = landed.make_fuel_bulletin("-21%", "–R$0,75", "+7,5%", "R$1")
    page_without_percentages = landed.make_fuel_bulletin(
        "zero", "-R$0,10", "zero", "+R$0,20"
    )
    noon = datetime(2025, 4, 16, 12)
    return [
        *[
            (area, RUN_DAY, noon, valid_page)
            for area in ("Sul", "Curta", "Metade", "Nova", "Ontem")
        ],
        (
            "Sul",
            RUN_DAY,
            RUN_DAY_FETCH_TIME,
            landed.make_fuel_bulletin("1%", "R$1", "1%", "R$1"),
        ),
        ("Sul", date(2025, 4, 15), noon, page_without_percentages),
        ("Sul", date(2025, 4, 14), datetime(2025, 4, 14, 9), valid_page),
        ("Sul", date(2025, 4, 14), noon, None),
        ("Sul", date(2025, 4, 12), noon, valid_page),
        ("Sul", date(2025, 4, 11), datetime(2025, 4, 11, 9), valid_page),
        (
            "Sul",
            date(2025, 4, 11),
            noon,
            landed.make_fuel_bulletin("1%", "R$1", "1%", "sem valor"),
        ),
        ("Sul", date(2025, 4, 10), noon, valid_page),
        ("Parada", date(2025, 4, 15), noon, valid_page),
        ("Parada", RUN_DAY, noon, landed.make_html_page("<p>Em breve</p>")),
    ]


def _make_workbooks() -> list[tuple]:
    def make_rows(count, last_month=landed.LAST_MONTH):
        return {
            f"{month} 00:00:00": [
                2000 + 37 * i,
                1500,
                500 + i,
                "-" if i == 20 else 900,
                0,
            ]
            for i, month in enumerate(make_month_starts(count, last_month))
        }

    main_rows = landed.make_workbook_rows(
        "a&b.xlsm",
        make_rows(26) | {"2025-03-01": [3100, 1500, 1, 2, 3], "Fonte: x": [1] * 5},
    )
    incomplete_header = (" Produção ", "Produção", None, "", "Licenciamento Total")
    return [
        *main_rows,
        *main_rows[3:9],
        *landed.make_workbook_rows("Velha.xlsm", make_rows(3, date(2024, 3, 1))),
        *landed.make_workbook_rows("Estreita.xlsm", make_rows(3), incomplete_header),
        *landed.make_workbook_rows("Feita.xlsm", make_rows(2)),
        *landed.make_workbook_rows("sem-nomes.xlsm", make_rows(2), [None] * 5),
        ("sem-cabeçalho.xlsm", 6, "2025-03-01", "1", "2", "3", "4", "5", None),
    ]


def _make_crime_payloads() -> list[tuple]:
    def iter_yearly_payloads(area, group_type, group_id, months_released):
        for year in range(2021, 2026):
            counts = [
                100 * (group_id + 1) + year % 7 * month
                for month in range(months_released if year == 2025 else 12)
            ]
            offences = [
                (None, [1] * len(counts)),
                (ROBBERY, counts),
                (ROBBERY, [5] * len(counts)),
            ]
            yield (
                area,
                group_type,
                group_id,
                year,
                RUN_DAY_FETCH_TIME,
                landed.make_crime_payload(*offences),
            )

    months_by_area = {"Sul": 3, "Feita": 3, "Velha": 2}
    scopes = (("ESTADO", 0), ("REGIÃO", 1), ("REGIÃO", 2))
    return [
        *[
            row
            for area, months_released in months_by_area.items()
            for scope in scopes
            for row in iter_yearly_payloads(area, *scope, months_released)
        ],
        *iter_yearly_payloads("Sem capital", "ESTADO", 0, 3),
        (
            "Nula",
            "ESTADO",
            0,
            2025,
            RUN_DAY_FETCH_TIME,
            landed.make_crime_payload((ROBBERY, [0, 4, None]), ("Furto", [1])),
        ),
        (
            "Nula",
            "REGIÃO",
            1,
            2025,
            RUN_DAY_FETCH_TIME,
            landed.make_crime_payload((ROBBERY, [2, 0, 3]), ("Furto", [0, None])),
        ),
        ("Falha", "ESTADO", 0, 2025, RUN_DAY_FETCH_TIME, None),
        (
            "Falha",
            "REGIÃO",
            1,
            2025,
            RUN_DAY_FETCH_TIME,
            '{"data": [{"listaDados": [{"delito"',
        ),
        ("Falha", "REGIÃO", 2, 2025, RUN_DAY_FETCH_TIME, '{"data": []}'),
    ]


def _make_publication_log() -> list[tuple]:
    return [
        (RUN_DAY, "stats", SPECIAL_CHARS_NAME, None),
        (RUN_DAY, None, "Feita/veiculos", False),
        (RUN_DAY, "bank", "fiscal", True),
        (RUN_DAY, "bank", None, True),
        (RUN_DAY, "bank", "", True),
        *[(RUN_DAY, "fuel", "Metade/diesel_pct", True)] * 2,
        (date(2025, 4, 2), "crime", "Feita/roubos", True),
        (date(2025, 3, 20), "crime", "Sul/roubos", True),
        (date(2025, 3, 20), "bank", "Moeda", True),
        (date(2025, 3, 20), "fuel", "a/b/gasolina_pct", True),
    ]
