"""Tests for rendered posts and their chart images."""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pytest

from releasedesk.plans.charts.svg import HEIGHT, WIDTH
from releasedesk.plans.gallery import outbox
from releasedesk.plans.outputs import OutputStore
from releasedesk.queries import charts, reports, runs, sql
from tests.landed import RUN_DAY
from tests.odd_landing import CONFLICTING_NAME
from tests.support import read_data_files, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def posts(spark, odd_dir):
    rows = collect_sorted_rows(
        reports.report_post_texts(spark, odd_dir), "publisher", "indicator", "body"
    )
    bodies = {(publisher, indicator): body for publisher, indicator, body in rows}
    assert len(bodies) == len(rows)
    return bodies


@pytest.fixture(scope="module")
def gallery(spark, odd_dir):
    return {
        (row.publisher, row.indicator): row
        for row in charts.chart_images(spark, odd_dir).collect()
    }


def find_svg_elements(row, tag):
    return ElementTree.fromstring(bytes(row.image)).findall(f"{{*}}{tag}")


def find_end_labels(row):
    return [
        label
        for label in find_svg_elements(row, "text")
        if label.get("font-size") == "15"
    ]


@pytest.mark.parametrize(
    ("publisher", "report", "names"),
    [
        ("bank", "reports_table_build", "SELECT indicator FROM ({})"),
        (
            "survey",
            "report_survey_confidence",
            "SELECT event FROM ({}) JOIN survey_catalog USING (entry_id)",
        ),
        (
            "stats",
            "report_stats_percent",
            "SELECT indicator FROM ({}) JOIN stats_catalog USING (entry_id)",
        ),
        ("fuel", "report_fuel_gap", "SELECT area || '/' || fuel FROM ({})"),
        ("vehicle", "report_vehicle_sector", "SELECT area || '/veiculos' FROM ({})"),
        ("crime", "report_crime_robbery", "SELECT area || '/roubos' FROM ({})"),
    ],
)
def test_every_indicator_with_a_report_has_one_post(
    odd_dir, posts, publisher, report, names
):
    expected = {
        name
        for (name,) in run_sql(odd_dir, names.format(sql.build_statement(report)))[1]
        if name
    }
    assert {name for source, name in posts if source == publisher} == expected


def test_every_post_has_heading_text_and_source(posts):
    for body in posts.values():
        assert re.fullmatch(
            r"(?s)\S+ .+, referência (\d\d/)?\d\d/\d{4}\n\n\S.*\n\nFonte: [\w ]+", body
        )
        assert not re.search("null|NaN|Infinity", body)


@pytest.mark.parametrize(
    ("publisher", "indicator", "expected"),
    [
        (
            "bank",
            "Externo <&>",
            [
                "🌎 Externo <&>, referência 03/2025",
                "• Saldo no mês: +R$0.12 bi",
                "12 meses: N/A",
            ],
        ),
        (
            "bank",
            "Moeda bissexta",
            ["• Em um ano: +7.69%", "• Desde dezembro de 2019: N/A"],
        ),
        ("stats", "Inflação", ["📉 Queda de -0.30% no mês.\n📈 Alta de"]),
        (
            "fuel",
            "Curta/diesel_pct",
            ["🔴 Defasagem DIESEL em Curta, referência 16/04/2025", "-21%", "ano: N/A"],
        ),
        (
            "vehicle",
            "Sul/veiculos",
            [
                "Licenciamento:\n• Total: alta de +7.3% no mês",
                "\n\nIndústria Nacional:\n• Produção:",
            ],
        ),
        (
            "crime",
            "Sul/roubos",
            [
                "Casos (estado): 104\n📈 Alta de 1.96% no mês.",
                "\n\nCasos (capital): 204",
            ],
        ),
    ],
)
def test_post_contains_expected_figures(posts, publisher, indicator, expected):
    for snippet in expected:
        assert snippet in posts[publisher, indicator]


def test_every_post_is_stored_with_valid_svg_within_canvas_bounds(posts, gallery):
    assert {key: row.body for key, row in gallery.items()} == posts
    for row in gallery.values():
        assert row.media_type == "image/svg+xml"
        assert not re.search(b"NaN|Infinity", row.image)
        for rect in find_svg_elements(row, "rect"):
            left = float(rect.get("x", 0))
            top = float(rect.get("y", 0))
            assert 0 <= left <= left + float(rect.get("width")) <= WIDTH
            assert 0 <= top <= top + float(rect.get("height")) <= HEIGHT


def test_bar_heights_are_proportional_to_values(gallery):
    chart = gallery["crime", "Sul/roubos"]
    heights = [
        float(rect.get("height")) for rect in find_svg_elements(chart, "rect")[1:]
    ]
    cases = [
        float(label.text)
        for label in find_svg_elements(chart, "text")
        if label.get("font-size") == "11"
    ]
    assert len(heights) == len(cases) == 26
    assert [height / heights[0] for height in heights] == pytest.approx(
        [n / cases[0] for n in cases], abs=0.01
    )


def test_line_has_one_vertex_per_value_and_breaks_at_null(gallery):
    continuous, with_gap = (
        path.get("d")
        for path in find_svg_elements(gallery["survey", CONFLICTING_NAME], "path")
    )
    assert (continuous.count("M"), continuous.count("L")) == (1, 59)
    assert (with_gap.count("M"), with_gap.count("L")) == (2, 57)


def test_line_endpoint_matches_last_value_on_y_axis(gallery):
    chart = gallery["survey", CONFLICTING_NAME]
    ticks = [
        float(label.text)
        for label in find_svg_elements(chart, "text")
        if label.get("text-anchor") == "end"
    ]
    tick_ys = [
        float(gridline.get("y1")) for gridline in find_svg_elements(chart, "line")
    ]
    end_y = int(find_svg_elements(chart, "path")[0].get("d").split()[-1]) / 10
    interpolated_value = ticks[0] + (ticks[-1] - ticks[0]) * (end_y - tick_ys[0]) / (
        tick_ys[-1] - tick_ys[0]
    )
    assert 4 <= len(ticks) == len(tick_ys) <= 12
    assert interpolated_value == pytest.approx(
        float(find_end_labels(chart)[0].text), abs=0.1
    )


def test_end_labels_with_equal_values_do_not_overlap(gallery):
    upper, lower = find_end_labels(gallery["survey", CONFLICTING_NAME])
    assert upper.text == lower.text
    assert float(lower.get("y")) - float(upper.get("y")) > float(upper.get("font-size"))


def test_fuel_chart_labels_adjustment_band_and_colours_last_gap(gallery):
    chart = gallery["fuel", "Curta/diesel_pct"]
    assert {"Zona de reajuste", "-20%"} <= {
        label.text for label in find_svg_elements(chart, "text")
    }
    assert [label.get("fill") for label in find_end_labels(chart)] == ["red"]


def test_chart_title_is_xml_escaped(gallery):
    assert (
        find_svg_elements(gallery["bank", "Externo <&>"], "text")[0].text
        == "Externo <&>"
    )


def test_outbox_returns_daily_posts_and_renders_images_once(
    spark, odd_dir, folder, gallery
):
    posts = runs.daily_outbox(spark, odd_dir, RUN_DAY, folder.path).collect()
    outputs = OutputStore(folder)
    assert sorted((post.indicator,) for post in posts) == collect_sorted_rows(
        outputs.reports.read(), "indicator"
    )
    for post in posts:
        expected = gallery[post.publisher, post.indicator]
        assert (post.body, post.image) == (expected.body, expected.image)
    files_before = read_data_files(folder.path)
    assert outbox(outputs, RUN_DAY).count() == len(posts)
    assert read_data_files(folder.path) == files_before
