"""Tests for HTML main text extraction. The pages and their malformed markup are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from gaugeline.llm import queries
from gaugeline.llm.html_text import find_dense_line_indexes, extract_main_text
from tests.llm.support import PAGE, make_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, collect_tuples

ONE = generate_text(1, 40)
TWO = generate_text(2, 40)
MENU = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
PAGES = {
    "furniture by element, role and class": (
        f"<title>Site</title><header><p>{TWO}</p></header><nav>{MENU}</nav><div id=cookie-bar>{TWO}"
        f"</div><article><header><h1>Title</h1></header><p>{ONE}<div class='ad x'><div>Buy</div>now"
        f"</div><p>End.</p><section class=comments><article>{TWO}</article></section></article>"
        f"<div role=complementary>{TWO}</div><form><p>{TWO}</form><footer>{TWO}</footer>",
        f"Title\n{ONE}\nEnd.",
    ),
    "nothing but plain containers": (
        f"<div><div>My site</div></div><div><ul>{MENU}</ul></div><div><div><h1>Title</h1>"
        f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p></div></div><div><div>All rights ours</div></div>",
        f"Title\n{ONE}\nShort.\n{TWO}",
    ),
    "references, inline markup and white space": (
        "<article><p> a &lt;b&gt;&amp;amp;\n\t<b>c</b>d&nbsp;&#x1F600; 1 < 2<br>next</p></article>",
        "a <b>&amp; cd \U0001f600 1 < 2\nnext",
    ),
    "markup inside scripts, comments and attributes": (
        '<script>a = "</p><p>no";</script><STYLE>p {}</STYLE><!-- <p>no</p> -->'
        '<p title="a > b">yes</p><p hidden>no</p><p style="display: none">no</p>',
        "yes",
    ),
    "markup inside a long attribute": (
        f'<article><p data-preview="{f"<p>{TWO}</p>" * 500}">{ONE}</p></article>',
        ONE,
    ),
    "a page wrapped in a form": (
        f"<form><div class=has-sidebar><main><p>{ONE}</main></form>",
        ONE,
    ),
    "links that belong to the article": (
        f"<article><p>{ONE}</p><p><a href=x>A source</a></p></article>",
        f"{ONE}\nA source",
    ),
    "labels in camel case": (
        f"<div class=cookieBanner>{TWO}</div><div class=hasSidebar><p>{ONE}</p></div>"
        f"<div id=commentList><p>{TWO}</p></div><div class=sideBar>{TWO}</div>",
        ONE,
    ),
    "a short article among long notices and teasers without labels": (
        f"<div>{TWO}</div><article><h1>Title</h1><p>Brief.</p></article><article>{TWO}</article>",
        "Title\nBrief.",
    ),
    "a headline in the main element, before its article": (
        f"<div>{TWO}</div><main><h1>Title</h1><article><p>{ONE}</p></article></main>",
        f"Title\n{ONE}",
    ),
    "a layout named after its sidebar": (
        "<header><h1>My site</h1></header><div class='layout sidebar-left'><div><h1>Title</h1>"
        f"<p>{ONE}</p></div><div class=sidebar>{TWO}</div></div>",
        f"Title\n{ONE}",
    ),
    "an article named after its comments": (
        f"<article class='post comments-open'><h1>Title</h1><p>{ONE}</p></article>",
        f"Title\n{ONE}",
    ),
    "the head of a post": (
        f"<div><div class=entry-header><h1>Title</h1></div><div><p>{ONE}</p></div></div>",
        f"Title\n{ONE}",
    ),
    "short lines beyond adverts": (
        f"<div><h1>Title</h1><div class=ad>Buy</div><p>{ONE}<div class=ad>Buy</div><p>End.</div>",
        f"Title\n{ONE}\nEnd.",
    ),
    "comments as articles within the article": (
        f"<article><article><h1>Title</h1><p>{ONE}</p><article><p>{TWO}</article></article>",
        f"Title\n{ONE}",
    ),
    "a menu that is never closed": (f"<nav><a href=/>Home<main><p>{ONE}</main>", ONE),
    "a slash that ends a value": (
        f"<div class=ad data-to=/a/>{TWO}</div><svg/><p>{ONE}",
        ONE,
    ),
    "references of thousands of digits": (
        f"<p>&#{'1' * 5000};&#{'0' * 5000}65;",
        "\ufffdA",
    ),
    "cut off": (f'<article><p>{ONE}</p></span></div><p>last <a href="', f"{ONE}\nlast"),
    "only furniture": (f"<nav>{MENU}</nav><footer>{ONE}</footer>", ""),
    "very long and very deep": (
        "<article>" + f"<div><p>{ONE}" * 20_000,
        "\n".join([ONE] * 20_000),
    ),
    "no markup": ("just  text", "just text"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list[tuple]:
    rows = [(None, page, name) for name, (page, _) in PAGES.items()] + [
        (1, "", None)
    ] * 2
    pages = with_conflicting_columns(make_df(spark, rows, PAGE), "text")
    return collect_tuples(extract_main_text(pages), "url", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert dict(extracted)[name] == PAGES[name][1]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, extracted):
    assert extracted.count((None, "")) == 2
    assert extract_main_text(make_df(spark, [], PAGE)).isEmpty()


def test_selects_line_blocks_by_text_density():
    def get_dense_lines(lines: list[str], window: int, threshold: int) -> list[str]:
        return [
            lines[index] for index in find_dense_line_indexes(lines, window, threshold)
        ]

    lines = [
        "logo",
        "",
        "",
        "",
        "head",
        "",
        "x" * 50,
        "",
        "",
        "tail",
        "",
        "",
        "",
        "foot",
    ]
    assert get_dense_lines(lines, 3, 40) == ["head", "x" * 50, "tail"]
    assert get_dense_lines(lines, 2, 40) == ["head", "x" * 50]
    assert get_dense_lines([*lines, "y" * 40], 3, 40)[-2:] == ["foot", "y" * 40]


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{data_dir('sf0.1')}/pages.parquet").to_pylist()
    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in pages
    ]
    assert_same_rows(
        collect_tuples(queries.page_texts(spark, data_dir("sf0.1"))), expected
    )
