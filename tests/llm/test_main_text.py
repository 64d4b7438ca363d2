"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import math
import random
import re

import pytest

from docferry.llm import jobs
from docferry.llm.main_text import Node, composite_density, extract_main_text, main_text
from tests.helpers import assert_rows_equal, frame
from tests.llm.brute_force import generate_text

RNG = random.Random(1)
ONE, TWO, THREE, ASIDE = (
    " ".join(generate_text(RNG, n_words).split()) for n_words in (60, 45, 70, 14)
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
BODY_HTML = f"<p>{ONE}</p><h2>Part two</h2><p>{TWO}<p>Yes.<p>{THREE}</p>"
EXPECTED_ARTICLE_TEXT = f"Title\n{ONE}\nPart two\n{TWO}\nYes.\n{THREE}"
COMMENTS_HTML = f"<div><b>reader</b><p>{ONE} {THREE}</p></div>" * 4

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header>
        <h1>Title</h1></header>{BODY_HTML}<aside>{ASIDE}</aside><footer>{ASIDE}</footer></article>
        <section>{COMMENTS_HTML}</section></main><footer>{ASIDE}</footer>""",
    "no hints": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ASIDE}</div><div><div><h1>Title</h1>{BODY_HTML}
        <div><ul>{NAV_LINKS_HTML}</ul></div></div><div><p>{ASIDE}</p><ul>{NAV_LINKS_HTML}</ul></div></div>
        <p>{ASIDE}""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieNotice">{ASIDE}</div>
        <div class="post"><h1 id="share">Title</h1><div class="entry">{BODY_HTML}
        <div class="ad-slot">{ASIDE}</div></div></div><div id="comments">{COMMENTS_HTML}</div></div>""",
    "long remarks without hints": f"<div><h1>Title</h1>{BODY_HTML}</div><div>{COMMENTS_HTML}</div>",
    "remarks under a heading": f"<div><h1>Title</h1>{BODY_HTML}<div><h3>4 Comments</h3>{COMMENTS_HTML}</div>",
    "remarks as articles": f"<article><h1>Title</h1>{BODY_HTML}<div><article>{ONE}</article></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Title</h1>{BODY_HTML}<tr><td>{ASIDE}</table>",
    "whole page in a form": f"<form><ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>{BODY_HTML}</div></form>",
    "split by an advert": f"""<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1><div class="x"><p>{ONE}</div>
        <div class="y"><a href="/buy">{ASIDE}</a></div>
        <div class="x"><h2>Part two</h2><p>{TWO}<p>Yes.<p>{THREE}</div></div>""",
    "line breaks only": f"""<div><ul>{NAV_LINKS_HTML}</ul></div>
        <div>Title<br><br>{ONE}<br>Part two<br>{TWO}<br>Yes.<br>{THREE}</div>""",
    "no container": f"<ul>{NAV_LINKS_HTML}</ul><h1>Title</h1>{BODY_HTML}<form><p>{ASIDE}<input></form>",
    "hidden parts": f"""<title>x</title><style>p{{}}</style><div><h1>Title</h1><!-- <p>no</p> -->
        <script>let a = "</p><p>no";</script>{BODY_HTML}<p hidden>no<p style="display: none">no</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_ARTICLE_TEXT


def test_preserves_article_lists_quotes_and_links():
    items = "".join(f"<li>{text}" for text in (ONE, TWO, THREE))
    page = f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><p>See <a href="/x">this</a>.<ol>{items}</ol>
        <blockquote><p>Short.</blockquote></div>"""
    assert main_text(page) == f"See this.\n{ONE}\n{TWO}\n{THREE}\nShort."


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<P title='a>b'> fish&amp;chips &lt;b&gt;\n\t&#233;<i>t</I>&eacute; &amp;lt; 1 < 2 "
    assert main_text(page) == "fish&chips <b> été &lt; 1 < 2"


def test_composite_density_matches_published_formula():
    body = Node("body", "", None)
    body.chars, body.link_chars = 1000, 200
    log_base = math.log(300 / 270 * 30 + 200 / 1000 * 300 + math.e)
    expected = 300 / 6 * math.log(300 / 30 * 6 / 2, log_base)
    assert composite_density(300, 30, 6, 2, body) == pytest.approx(expected)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("plain text", "plain text"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{ASIDE}</footer>", ""),
        ("<p>cut off<a href='/x", "cut off"),
        ("</div></p>stray<![odd]><!-- open", "stray"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>text" + "<a " * 100_000, "text"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        (f"<p>{ONE}" * 5000, "\n".join([ONE] * 5000)),
    ]
    pages_df = frame(spark, "html string, text int", [(page, 1) for page, _ in cases])
    assert_rows_equal(extract_main_text(pages_df), cases)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_job_extracts_article_text(spark, data_root):
    def extract_article_text(page: str) -> str:
        article = page.partition("<article>")[2].partition("</article>")[0]
        texts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, texts))

    data_dir = str(data_root / "sf0.1")
    pages = jobs.read_corpus_table(spark, data_dir, "pages").collect()
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_rows_equal(jobs.page_texts(spark, data_dir), expected)
