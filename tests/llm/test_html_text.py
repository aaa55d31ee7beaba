"""Tests for main text extraction from synthetic HTML pages in several markup styles."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_sample_column
from tests.support import collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.html_text import main_text, two_means_threshold


def words(seed, count):
    return " ".join(generate_text(seed, count).split())


BLOCKS = [
    "The title",
    words(1, 90),
    "Short.",
    "A heading",
    words(2, 120),
    "First item",
    "Second item",
    words(3, 8),
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{words(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><div><a href="/u">Reader {n}</a></div><p>{words(10 + n, 40)}</p></div>'
    for n in range(9)
)
REPLIES_HTML = "".join(
    f"<article><p>{words(20 + n, 90)}</p></article>" for n in range(3)
)
SMALL_PRINT = words(4, 25)
HTML_FRAGMENTS = """<p> </p> <li> <td> <tr> </div> <div> <nav> <h1> <a> <main> <article> <h2>Comments <svg>
    <![x <!-- < &# a""".split()

PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style><script>let a = "<p>x</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}
        <footer>{SMALL_PRINT}</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside><p>{words(5, 200)}</p></aside><footer>{SMALL_PRINT}</footer>""",
    "named": f"""<div class="cookieNotice"><p>{SMALL_PRINT}</p></div><div id="top-menu">{LINKS}</div>
        <div class="content with-sidebar">{ARTICLE}<div class="ad">{SMALL_PRINT}</div><form>{SMALL_PRINT}</form>
        <p hidden>{SMALL_PRINT}</p></div><div class="comment-list">{COMMENTS_HTML}</div>""",
    "unnamed": f"""<div class="a">{LINKS}</div><div class="b">{SMALL_PRINT}</div><div class="c"><div class="d">{ARTICLE}
        </div><div class="e">{LINKS}<p>{SMALL_PRINT}</p></div></div><div class="f">{COMMENTS_HTML}</div>
        <div class="g">{SMALL_PRINT}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>{words(6, 6)}</table>",
    "flat": f"<body>{LINKS}{ARTICLE}{LINKS}<div>{words(6, 6)}</div></body>",
    "in_one_form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><footer>{SMALL_PRINT}</footer></form>",
    "nested_replies": f"<article>{ARTICLE}<section><h2>3 Comments</h2>{REPLIES_HTML}</section>{REPLIES_HTML}</article>",
    "captioned_remarks": f"{LINKS}<div>{ARTICLE}<div><h3>Comments</h3>{COMMENTS_HTML}</div></div>",
    "long_sidebar": f'{LINKS}<div class="a">{ARTICLE}</div><div class="b"><h3>About</h3><p>{words(7, 400)}</p></div>',
    "site_name_as_title": f"""<div class="a"><h1>Site</h1><p>{words(8, 6)}</p></div>{LINKS}
        <div class="b">{ARTICLE.replace("h1>", "h2>")}</div>""",
    "post_header": f'{LINKS}<div><div class="post-header">{ARTICLE.replace("</h1>", "</h1></div><div>")}</div></div>',
    "labelled": f"""<article>{ARTICLE}<div aria-hidden="true">{SMALL_PRINT}</div>
        <div aria-label="Advertisement">{SMALL_PRINT}</div></article>""",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_full_article_without_boilerplate(style):
    assert main_text(PAGES[style]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("<main><article>", f"</article><section>{REPLIES_HTML}</section></main>"),
        ("<main><article>", f"</article><div>{COMMENTS_HTML}</div></main>"),
        (
            f'{LINKS}<div class="a">',
            f'</div><div class="b">{COMMENTS_HTML}</div><div class="c"><p>{SMALL_PRINT}</p></div>',
        ),
    ],
    ids=["replies", "remarks", "unnamed"],
)
def test_prefers_short_article_over_longer_comments(before, after):
    assert (
        main_text(f"{before}<h1>Title</h1><p>{words(1, 14)}</p>{after}")
        == f"Title\n{words(1, 14)}"
    )


def test_extracts_article_split_by_ad():
    parts = f'<div class="a"><p>{words(1, 130)}</p></div><div class="ad">Buy</div><div class="b"><p>{words(2, 160)}'
    assert main_text(f"{LINKS}<div><h1>Title</h1>{parts}").split("\n") == [
        "Title",
        words(1, 130),
        words(2, 160),
    ]


def test_preserves_comments_heading_in_article_body():
    page = f"<article><h1>Syntax</h1><p>{words(1, 40)}<h2>Comments</h2><p>{words(2, 40)}</article>"
    assert main_text(page).split("\n") == [
        "Syntax",
        words(1, 40),
        "Comments",
        words(2, 40),
    ]


def test_extracts_title_and_sibling_sections_with_same_structure():
    sections = "".join(
        f'<div class="part"><h2>Part {n}</h2><p>{words(n, 80)}</p></div>'
        for n in range(3)
    )
    expected = [
        "Title",
        *(block for n in range(3) for block in (f"Part {n}", words(n, 80))),
    ]
    assert (
        main_text(f"{LINKS}<h1>Title</h1><div>{sections}</div>{LINKS}").split("\n")
        == expected
    )


def test_decodes_entities_and_collapses_whitespace_across_inline_tags():
    page = "<article><header><h1> A &amp;\n B </h1></header><p>x&lt;y&#33; <b>bo</b>ld&nbsp;\t<a href=u>link</a>.<br>z"
    assert main_text(page) == "A & B\nx<y! bold link.\nz"


@pytest.mark.parametrize(
    "page",
    ["", "  ", "<p></p>", f"<nav>{LINKS}</nav><footer>text</footer>", "<script>a<b"],
)
def test_page_without_content_returns_empty_string(page):
    assert main_text(page) == ""


def test_long_deeply_nested_page_is_not_truncated():
    assert main_text("<div><b>" * 20_000 + "<p>text</i>" * 20_000) == "\n".join(
        ["text"] * 20_000
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text(" ".join(fragments)).splitlines()
    )


def test_two_means_threshold_separates_clusters():
    assert 2 < two_means_threshold(np.array([1.0, 2, 1, 20, 22, 1])) < 20
    assert two_means_threshold(np.array([20.0, 21, 22])) < 20


def test_page_texts_job_on_sample_data(spark, sample_data):
    expected = []
    for page_id, page in read_sample_column(sample_data, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted_rows(jobs.page_texts(spark, sample_data).drop("url")) == expected
    )
