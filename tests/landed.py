"""Builders for small landing directories. All pages and payloads are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from releasedesk.sources.landing import SCHEMAS

RUN_DAY = date(2025, 4, 16)
LAST_MONTH = date(2025, 3, 1)
RUN_DAY_FETCH_TIME = datetime(2025, 4, 16, 8)
EARLIER_FETCH_TIME = datetime(2025, 3, 20, 8)

WORKBOOK_LINK_TEXT = "Planilha (automóveis, comerciais leves, caminhões, ônibus, total)"
WORKBOOK_HEADER = (
    "Licenciamento Total",
    "Licenciamento Nacionais",
    "Licenciamento Importados",
    "Produção",
    "Exportação",
)
ROBBERY = "TOTAL DE ROUBO - OUTROS (1)"

_MONTH_FIELDS = "janeiro fevereiro marco abril maio junho julho agosto setembro outubro novembro dezembro".split()
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    fields = [field.split(" ") for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
        for i, (name, sql_type) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_landing(landing_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every landing table, leaving those not in ``tables`` empty."""
    for table_name in SCHEMAS:
        write_table(
            landing_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(landing_dir)


def add_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def make_month_starts(count: int, last: date = LAST_MONTH) -> list[date]:
    """Return the start dates of ``count`` months ending with ``last``, in ascending order."""
    end_index = last.year * 12 + last.month
    return [
        date(month_index // 12, month_index % 12 + 1, 1)
        for month_index in range(end_index - count, end_index)
    ]


def make_weekdays(count: int, last: date = RUN_DAY) -> list[date]:
    days = (last - timedelta(days=offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def make_monthly_points(
    code: str,
    values: Sequence[float | None],
    last: date = LAST_MONTH,
    at: datetime = RUN_DAY_FETCH_TIME,
) -> list:
    return [
        (code, month, value, at)
        for month, value in zip(make_month_starts(len(values), last), values)
    ]


def make_html_page(content: str) -> str:
    body = f'<body><a href="/">Início</a>{content}</body>'
    return f"<!DOCTYPE html>\n<html><head><title>Teste</title></head>{body}</html>"


def bank_calendar(*events: tuple[str | None, str | None, str | None]) -> str:
    items = [
        {"evento": event, "dataEvento": day, "descricao": text, "local": None}
        for event, day, text in events
    ]
    return json.dumps({"conteudo": items})


def survey_calendar(*events: tuple[str, str, str]) -> str:
    items = "".join(
        f'<li><div class="views-field views-field-title"><a href="/n">{title}</a></div>'
        f'<div class="views-field-field-divulgacao-data"><span>{day}</span></div>'
        f'<div class="views-field-field-divulgacao-horario x">{hour}</div></li>\n'
        for title, day, hour in events
    )
    return make_html_page(
        f'<ul class="calendario-antigo"><li>x</li></ul><ul class="a calendario">{items}</ul>'
    )


def stats_calendar(*events: tuple[str, str, str]) -> str:
    items = "".join(
        f'<li><div class="agenda--lista__data">{day}</div><div class="agenda--lista__evento"><a>{title}</a>'
        f'<p class="metadados--agenda">Período de referência: {period}</p></div></li>\n'
        for title, day, period in events
    )
    return make_html_page(f'<ul class="agenda--lista">{items}</ul>')


def vehicle_home(*headings: str) -> str:
    return make_html_page("".join(f"<h4>{heading}</h4>" for heading in headings))


def vehicle_links(*links: tuple[str, str]) -> str:
    anchors = "".join(
        f'<p><a class="f" href="{url}"><b>{text}</b></a></p>' for text, url in links
    )
    return make_html_page(f'<div class="et_pb_tab_content">{anchors}</div>')


def fuel_listing(*titles: str) -> str:
    return make_html_page(
        "".join(
            f'<div class="card"><h5 class="card-title">{title}</h5></div>'
            for title in titles
        )
    )


def make_fuel_bulletin(
    diesel_pct: str, diesel_amount: str, gasoline_pct: str, gasoline_amount: str
) -> str:
    paragraphs = "".join(
        f"<p>Defasagem média de {percent} no dia.</p><p>Por litro, média de: <b>{amount}</b>/L.</p>"
        for percent, amount in (
            (diesel_pct, diesel_amount),
            (gasoline_pct, gasoline_amount),
        )
    )
    return make_html_page(
        f'<div class="page-content blog-content"><p>O frete subiu 3% e custa R$5,26.</p>{paragraphs}</div>'
    )


def make_stats_payload(*records: tuple[str | None, str | None, str | None]) -> str:
    header = {"V": "1", "D3C": "200001", "D2N": "Variação mensal"}
    return json.dumps(
        [
            header,
            *(
                {"V": value, "D3C": period, "D2N": label}
                for value, period, label in records
            ),
        ]
    )


def make_survey_page(*rows: Sequence[str]) -> str:
    table_rows = "\n".join(
        "<tr>" + "".join(f'<td class="n">{cell}</td>' for cell in row) + "</tr>"
        for row in rows
    )
    unrelated_table = '<table id="f"><tr><td>01/2000</td><td>1</td></tr></table>'
    return make_html_page(
        f'{unrelated_table}<table class="g" id="xgdvConsulta_DXMainTable">{table_rows}</table>'
    )


def make_crime_payload(*offences: tuple[str | None, Sequence[int | None]]) -> str:
    """Build a crime JSON payload, padding each offence's monthly counts with zeros."""
    items = [
        {"delito": {"delito": name}, **dict(zip(_MONTH_FIELDS, [*counts, *[0] * 12]))}
        for name, counts in offences
    ]
    return json.dumps({"data": [{"listaDados": items}, {"listaDados": items[:1]}]})


def make_workbook_rows(
    url: str,
    rows: Mapping[str, Sequence],
    header: Sequence[str | None] = WORKBOOK_HEADER,
) -> list[tuple]:
    title_row = (url, 1, "2025-04-01", "9", None, None, None, None, None)
    data_rows = [
        (url, row_number, month, *map(str, cells), "nota")
        for row_number, (month, cells) in enumerate(rows.items(), 6)
    ]
    return [title_row, (url, 5, "Mês", *header, "Notas"), *data_rows]
