"""Test column expressions against hand-computed values and the Python standard library."""

from __future__ import annotations

import html
import math
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import array, date_add, lit

from releasedesk.functions import (
    axes,
    dates,
    frames,
    markup,
    numbers,
    payloads,
    wording,
)
from tests.landed import make_month_starts
from tests.support import evaluate_expression


def assert_expression_results(spark, expression, schema, cases):
    assert evaluate_expression(
        spark, expression, schema, [input_value for input_value, _ in cases]
    ) == [expected for _, expected in cases]


def test_parse_number_accepts_only_plain_numbers(spark):
    invalid_inputs = ["...", "-", "0,5", "1e3", ".5", "5.", "NaN", "1d", "٣", "", None]
    valid_cases = [("0.5", 0.5), (" -12\t", -12.0), ("+007", 7.0)]
    assert_expression_results(
        spark,
        numbers.parse_number,
        "text STRING",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_prose_number_handles_decimal_commas_and_dashes(spark):
    cases = [("–R$0,12", -0.12), ("R$1,30", 1.3), ("+7,5%", 7.5), ("-12%", -12.0)]
    assert_expression_results(spark, numbers.parse_prose_number, "text STRING", cases)


def test_nan_and_infinities_are_null(spark):
    assert_expression_results(
        spark,
        numbers.finite,
        "value DOUBLE",
        [(math.nan, None), (math.inf, None), (-math.inf, None), (-1.5, -1.5)],
    )


def test_percent_change_is_null_for_zero_base(spark):
    cases = [
        ((3.0, 2.0), 50.0),
        ((1.0, 0.0), None),
        ((None, 1.0), None),
        ((-1.0, -2.0), -50.0),
    ]
    assert_expression_results(
        spark, numbers.percent_change, "value DOUBLE, base DOUBLE", cases
    )


@pytest.mark.parametrize(
    ("pattern", "valid", "day", "invalid"),
    [
        (
            "dd/MM/yyyy",
            "29/02/2024",
            date(2024, 2, 29),
            ["29/02/2025", "1/02/2024", "01/02/24", "01/01/0000", "02/2024"],
        ),
        (
            "yyyyMM",
            "202403",
            date(2024, 3, 1),
            ["202413", "20243", "2024031", "+02403", "202403\n"],
        ),
        ("M/yyyy", "3/2024", date(2024, 3, 1), ["0/2024", "13/2024", "003/2024"]),
    ],
)
def test_parse_date_requires_exact_format(spark, pattern, valid, day, invalid):
    cases = [(valid, day), *((text, None) for text in [*invalid, "", None])]
    assert_expression_results(
        spark, lambda text: dates.parse_date(text, pattern), "text STRING", cases
    )


def test_month_names_are_accent_sensitive(spark):
    inputs = [
        ("Março", "2024"),
        ("MARÇO", "2024"),
        ("Marco", "2024"),
        ("Março", "0000"),
    ]
    march = date(2024, 3, 1)
    schema = "name STRING, year STRING"
    assert evaluate_expression(spark, dates.named_month, schema, inputs) == [
        march,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, lambda *args: dates.named_month(*args, any_case=True), schema, inputs
    )[:2] == [march, march]


@pytest.mark.parametrize("count", [1, 3, 5, 12])
def test_add_business_days_matches_naive_implementation(spark, count):
    def add_business_days_naive(day):
        following_days = (day + timedelta(days=offset) for offset in range(1, 30))
        return [candidate for candidate in following_days if candidate.weekday() < 5][
            count - 1
        ]

    days = [date(2024, 2, 26) + timedelta(days=offset) for offset in range(7)]
    assert_expression_results(
        spark,
        lambda day: dates.add_business_days(day, count),
        "day DATE",
        [(day, add_business_days_naive(day)) for day in days],
    )


def test_previous_month_crosses_year_boundary():
    assert dates.previous_month(date(2025, 1, 31)) == date(2024, 12, 1)


def test_text_extraction_strips_tags_decodes_entities_and_normalizes_whitespace(spark):
    cases = [
        ("97.5", "97.5"),
        ('\n <b>A&#231;ude</b>&nbsp;&amp;  <i title="a > b">Cia</i> ', "Açude & Cia"),
        ("1 < 2 &lt;b&gt;", "1 < 2 <b>"),
        ("", ""),
        (None, None),
    ]
    assert_expression_results(spark, markup.text_of, "html STRING", cases)


def test_decode_entities_matches_standard_library(spark):
    texts = [
        "&amp;lt;",
        "&ccedil;&Atilde;&ndash;",
        "&#x1F600;&#X41;&#065;",
        "R&D; & co",
        "&nosuch;",
        "a&&amp;",
    ]
    assert_expression_results(
        spark,
        markup.decode_entities,
        "text STRING",
        [(text, html.unescape(text)) for text in texts],
    )


def test_element_match_requires_all_classes_in_any_order(spark):
    cases = [
        ('<div class="b x a">1</div><div id="i" class="a b">2</div>', ["1", "2"]),
        ('<div class="a">1</div><div class="a-b">2</div><div class="a bb">3</div>', []),
        ('<div data-class="a b">1</div><divider class="a b">2</divider>', []),
        (
            '<!-- <div class="a b">1</div> --><script>"<div class="a b">2</div>"</script>',
            [],
        ),
    ]
    assert_expression_results(
        spark,
        lambda page: markup.Element("div", ("a", "b")).texts(
            markup.strip_hidden_markup(page)
        ),
        "html STRING",
        cases,
    )


def test_finds_element_at_end_of_large_page(spark):
    page = (
        '<p title="x">texto &amp; mais</p>' * 60_000 + '<h4 class="fim">16/04/2025</h4>'
    )
    assert_expression_results(
        spark,
        lambda body: markup.Element("h4", ("fim",)).texts(body),
        "html STRING",
        [(page, ["16/04/2025"])],
    )


def test_json_validation_requires_single_complete_document(spark):
    # Synthetic, deliberately malformed payloads.
    invalid_bodies = [
        '{"a": [1, 2',
        '{"a": 1} trailing',
        "{'a': 1}",
        '{"a": NaN}',
        "[1][2]",
        '"text"',
        "12",
        "<html>",
    ]
    cases = [
        ('{"a": [1]}', True),
        (" []\n", True),
        *((body, False) for body in invalid_bodies),
    ]
    assert_expression_results(spark, payloads.is_json_document, "body STRING", cases)


def test_json_records_preserves_positions_and_returns_null_when_truncated(spark):
    cases = [
        ('{"data": [{"n": 1}, 7, null, {"n": 2}]}', [1, None, None, 2]),
        ('{"data": [{"n": 1}, {"n": 2', None),
        ('{"data": {"n": 1}}', None),
    ]
    assert_expression_results(
        spark,
        lambda body: payloads.json_records(body, "n BIGINT", ["data"])["n"],
        "body STRING",
        cases,
    )


def test_rounding_matches_python_formatting(spark):
    values = [0.125, 0.375, 2.675, 1.005, -0.004, -1234.5, 2.0**46 - 0.125, 0.0]
    assert_expression_results(
        spark,
        lambda value: wording.fixed(value, 2),
        "value DOUBLE",
        [(value, f"{value:.2f}") for value in values],
    )


def test_large_values_are_formatted_exactly(spark):
    values = [
        1e15 + 0.125,
        1e15 + 0.375,
        -1e14 - 0.984375,
        2.0**52 - 0.5,
        -4.5672312988598483e17,
        1e23,
        1e27,
    ]
    for decimals in (0, 1, 2):
        cases = [(value, f"{value:.{decimals}f}") for value in values]
        assert_expression_results(
            spark, partial(wording.fixed, decimals=decimals), "value DOUBLE", cases
        )


def test_values_too_large_for_exact_formatting_still_round_trip(spark):
    values = [3e27, -1.5e300]
    assert (
        list(
            map(
                float,
                evaluate_expression(
                    spark, lambda value: wording.fixed(value, 2), "value DOUBLE", values
                ),
            )
        )
        == values
    )


def test_rejects_json_with_trailing_text(spark):
    # Synthetic, deliberately malformed payloads.
    suffixes = [
        ',"x":1',
        '},{"y":1',
        ",1",
        "]",
        '],"x":[1',
        ',"document":{}',
        ',"document_ended":true}]',
        " x",
    ]
    bodies = ['{"data": [{"n": 1}]}' + suffix for suffix in suffixes]
    assert_expression_results(
        spark,
        payloads.is_json_document,
        "body STRING",
        [(body, False) for body in bodies],
    )
    parse_records = partial(
        payloads.json_records, record_fields="n BIGINT", path=["data"]
    )
    assert_expression_results(
        spark, parse_records, "body STRING", [(body, None) for body in bodies]
    )


def test_only_indexed_array_element_must_match_schema(spark):
    siblings = ['"nota"', "7", "[1]", "null", '{"list": 3}', '{"list": [{"n": 2}]}']
    cases = [
        (f'{{"data": [{{"list": [{{"n": 1}}]}}, {sibling}]}}', [1])
        for sibling in siblings
    ]
    cases.append(('{"data": ["nota", {"list": [{"n": 1}]}]}', None))
    assert_expression_results(
        spark,
        lambda body: payloads.json_records(body, "n BIGINT", ["data", 0, "list"])["n"],
        "body STRING",
        cases,
    )


def test_decodes_html5_entities(spark):
    texts = [
        "5&percnt; R&dollar;&colon;",
        "&#150;3 &#x96; &#128;",
        "&star;&NotEqualTilde;&apos;",
    ]
    assert_expression_results(
        spark,
        markup.decode_entities,
        "text STRING",
        [(text, html.unescape(text)) for text in texts],
    )


def test_template_renders_nulls_as_na(spark):
    def render_template(*_):
        return wording.fill("100% {name} em {day:MM/yyyy}: {change:+.1f%}")

    cases = [
        (("5%s", date(2025, 3, 1), 1.25), "100% 5%s em 03/2025: +1.2%"),
        ((None,) * 3, "100% N/A em N/A: N/A"),
    ]
    assert_expression_results(
        spark, render_template, "name STRING, day DATE, change DOUBLE", cases
    )


def test_round_ticks_cover_range_at_any_scale_with_bounded_count(spark):
    ranges = [(87.3, 121.0), (-0.004, 0.013), (3e12, 9.9e12), (7.3, 7.3), (-1.0, 1e9)]
    *tick_lists, null_range_ticks = evaluate_expression(
        spark, axes.round_ticks, "low DOUBLE, high DOUBLE", [*ranges, (None, None)]
    )
    assert tick_lists[0] == list(range(85, 126, 5))
    assert all(
        ticks[0] <= low <= high <= ticks[-1] and len(ticks) <= 12
        for ticks, (low, high) in zip(tick_lists, ranges)
    )
    assert null_range_ticks is None


def test_axis_ticks(spark):
    date_range = (date(2019, 2, 1), date(2020, 1, 15))
    four_month_ticks = [
        date(2019, 2, 1),
        date(2019, 6, 1),
        date(2019, 10, 1),
        date(2020, 1, 15),
    ]
    same_month_range = (date(2019, 2, 3), date(2019, 2, 9))
    month_cases = [
        (date_range, four_month_ticks),
        (same_month_range, list(same_month_range)),
    ]
    assert_expression_results(
        spark,
        lambda first, last: axes.month_ticks(first, last, 4),
        "first DATE, last DATE",
        month_cases,
    )
    value_cases = [((-13.0, 22.0), list(range(-15, 30, 5))), ((5.0, 5.0), [5])]
    assert_expression_results(
        spark,
        lambda low, high: axes.value_ticks(low, high, 5),
        "low DOUBLE, high DOUBLE",
        value_cases,
    )


def test_accumulated_change_requires_two_full_years(spark):
    complete_values = [float(value) for value in range(24, 0, -1)]
    values_with_null = [*complete_values[:20], None, *complete_values[21:]]
    zero_base_values = complete_values[:12] + [0.1, 0.2, -0.3] * 4
    inputs = [
        complete_values,
        complete_values[:23],
        values_with_null,
        zero_base_values,
        None,
    ]
    changes = evaluate_expression(
        spark, frames.accumulated_change, "obs_values ARRAY<DOUBLE>", inputs
    )
    assert changes == [pytest.approx((222 / 78 - 1) * 100), None, None, None, None]


def test_sums_and_lookups_use_calendar_dates(spark):
    frame_row = (make_month_starts(4)[::-1], [8.0, None, 2.0, 1.0])

    def build_sums_and_lookups(_, values):
        january, february, march = (lit(day) for day in make_month_starts(3))
        return array(
            frames.sum_between_dates(values, january, february),
            frames.sum_between_dates(values, date_add(march, 1), date_add(march, 9)),
            frames.value_at_date(values, january),
            frames.value_at_date(values, date_add(january, 1)),
        )

    assert_expression_results(
        spark,
        build_sums_and_lookups,
        "dates ARRAY<DATE>, obs_values ARRAY<DOUBLE>",
        [(frame_row, [2.0, 0.0, 2.0, None])],
    )
