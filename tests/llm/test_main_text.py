"""Tests that main text extraction returns the full article without boilerplate. All pages are synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from releasedesk.llm.html_blocks import parse_page
from releasedesk.llm.main_text import select_content_blocks, extract_main_text
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

BLOCKS = [
    "The headline",
    generate_text(1, 70),
    "Short.",
    "A heading",
    generate_text(2, 90),
    "first item",
    "second item",
    generate_text(3, 9),
]
ARTICLE = (
    "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote><p>{}</p></blockquote>"
).format(*BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(30))
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, as most sites do. By going on, you agree."
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 25)}</p></div>" for n in range(10, 30)
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}<aside><p>{generate_text(7, 300)}</aside>"
        f"<form><p>{COOKIE_NOTICE}<button>Send</button></form></article><section id='comments'>{COMMENTS}</section></main>"
        f"<footer>{generate_text(8, 400)}</footer>"
    ),
    "named divs": (
        f'<div class="sidebar-layout"><div class=topNav>{MENU}</div><div class="post">{ARTICLE}'
        f'<div class="ad-slot"><p>{generate_text(7, 200)}</p></div></div><div ID="Sidebar"><p>{generate_text(8, 300)}</div></div>'
    ),
    "nameless divs": (
        f'<div class="a">{MENU}</div><div class="b"><p>{COOKIE_NOTICE}</p></div><div class="c"><div class="d">{ARTICLE}'
        f'<div class="e">Buy now, pay later!</div><div class="f">{MENU}</div></div>'
        f'<div class="g">{COMMENTS}</div></div>'
    ),
    "headline in a header": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1><p>By A. Writer</p></header>"),
    "headline above the text": "<div class=top><h1>Site</h1></div><div>"
    + ARTICLE.replace("</h1>", "</h1><div>"),
    "layout table": f"<table><tr><td class=l>{MENU}<td class=m>{ARTICLE}<tr><td class=n>{COOKIE_NOTICE}</table>",
    "page in a form": f"<form><div>{MENU}</div><div class=x>{ARTICLE}</div><p hidden>{generate_text(9, 500)}</p></form>",
}


def extract_blocks(markup: str) -> list[str]:
    return select_content_blocks(parse_page(markup), threshold=0.4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_blocks(
            f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}</body>"
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a &amp;lt; b &#233;&#xE9; &eacute;&nbsp;\n c &bogus; 1 < 2",
            ["a &lt; b éé é c &bogus; 1 < 2"],
        ),
        ("<P>in<B>line<br>break<p>next</b></i></div>", ["inline break", "next"]),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z<svg><text>w</svg>',
            ["z"],
        ),
        (
            "<p>see <a href=/x>this</a> page, too<span style='display: none'>not</span>",
            ["see this page, too"],
        ),
        ('<div class="post tag-social has-comments"><p>text</p></div>', ["text"]),
        ("<pre><span class=comment># kept</span></pre>", ["# kept"]),
        (
            "<article><h1>Oh</h1><p>Hi</p></article><div>A notice that is longer, and has commas.</div>",
            ["Oh", "Hi"],
        ),
        (
            f"<div><p>{BLOCKS[1]}<p>{BLOCKS[4]}</div><article>Next</article>",
            [BLOCKS[1], BLOCKS[4]],
        ),
        ("<article></article><nav>Home</nav><footer>All rights reserved.</footer>", []),
        ('<p>cut off <a href="htt', ["cut off"]),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
)
def test_extracted_text_matches_browser_rendering(markup, expected):
    assert extract_blocks(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            "< > / p li td tr a div h1 form script ! - = ' & # ; x".split() + [" "]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(markup):
    assert all(
        block == " ".join(block.split()) != "" for block in extract_blocks(markup)
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x.", "<b>", "<", "<a ", "<!--", "<script ", "<p a='", "</p>", "<li><b>x"],
)
def test_deeply_nested_or_malformed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    extract_blocks(unit * 30_000)
    assert time.process_time() - start_time < 3


def test_preserves_edge_case_rows_and_does_not_truncate_long_articles(spark):
    paragraphs = [generate_text(seed, 100) for seed in range(1500)]
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "v", "plain")] * 2,
        (3, "w", "<p>".join(["", *paragraphs])),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).withColumn("text", lit("other"))
    expected_texts = ["", "", "plain", "plain", "\n\n".join(paragraphs)]
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
