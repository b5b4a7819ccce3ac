"""Tests for main text extraction across page layouts, using synthetic valid and malformed HTML."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_text, read_table_rows, count_rows_by
from tests.support import assert_same_rows, make_df
from wickline.llm.jobs import page_texts
from wickline.llm.main_text import extract_main_text, main_text

A, B, C = (
    f"{random_text(seed, 30)}, {random_text(seed + 9, 20)}, and so on."
    for seed in range(3)
)
BOILERPLATE = f"junk, {random_text(5, 25)}"
LINKS = "".join(f'<li><a href="/{n}">{BOILERPLATE}</a>' for n in range(9))
COMMENTS_HTML = f"<div><p>{BOILERPLATE}<p>{BOILERPLATE}</div>" * 30
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
FRAGMENTS = [
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<a href>",
    "</a>",
    "<script>",
    *"<![&#x;-'>\0 ",
]

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}
        </article><aside>{COMMENTS_HTML}</aside></main><footer>{BOILERPLATE}</footer>""",
    "class names": f"""<div id="cookieBanner">{BOILERPLATE}</div><div class="wrap has-sidebar"><div
        class="post-body">{ARTICLE_HTML}</div><div class="post-comments">{COMMENTS_HTML}</div></div>""",
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{BOILERPLATE}</div><div>{ARTICLE_HTML}</div><div><p>junk</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>{BOILERPLATE}</table>",
    "split": f"""<div><h1>Title</h1><div class="x"><p>{A}<p>{B}</div><div class="y">{BOILERPLATE}</div>
        <div class="x"><p>{C}</div></div>""",
    "sections": f"""<article><header><h1>Title</h1><p>By junk</p></header><section><p>{A}<p>{B}
        </section><div class="ad-slot">{BOILERPLATE}</div><section><ul><li>{C}</ul></section><ul>{LINKS}
        </ul><section id="comments"><article>{COMMENTS_HTML}</article></section></article>""",
    "title outside": f"<div><h1>Title</h1><div><div><p>{A}<p>{B}<p>{C}</div></div></div><div>junk",
    "whole-page form": f"<form><div>{ARTICLE_HTML}</div></form><form><p>{BOILERPLATE}<button>Go</button></form>",
    "line breaks": f'<div id="content">Title<br>{A}<br><br>{B}<hr>{C}</div><div>{BOILERPLATE}</div>',
    "hidden": f"""<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE}<p style="display: none">{BOILERPLATE}<p><span class="ad">
        junk</span><script>var a = "</p>junk";</script><style>p {{}}</style>
        <!-- <p>junk --></div>""",
    "unclosed": f"<head><title>junk</title><body><div><h1>Title</h1><p><b>{A}<p><i>{B}<p>{C}<a hre",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"Title {A} {B} {C}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x20AC; &copy AT&T", "a &amp; <b> é€ © AT&T"),
        (
            "<p> in<b>li</b>ne \n\t <a href=x>link</a>.&nbsp;</p><p>b</p>",
            "inline link. b",
        ),
        (f"<div>{BOILERPLATE}</div><article><p>Short.</article>", "Short."),
        (f"<nav>{LINKS}</nav><div class=ad>{BOILERPLATE}</div><article></article>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<div><p>same a</p></div><div><p>same b</p></div>", "same a same b"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


def test_decodes_arbitrarily_long_numeric_character_references():
    assert (
        main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\N{REPLACEMENT CHARACTER}"
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<article>" + "<p>a</b></i>" * 30_000) == " ".join("a" * 30_000)
    assert main_text("<article>" + "<div><b>a" * 30_000) == " ".join("a" * 30_000)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extraction_handles_nulls_duplicates_and_existing_text_column(spark):
    rows = [{"page_id": 1, "html": "<p>a", "text": 5}] * 2 + [
        {"html": ""},
        {"page_id": 2},
    ]
    pages_df = make_df(spark, rows, "page_id long, url string, html string, text int")
    expected = Counter(
        [(1, None, "a"), (1, None, "a"), (None, None, ""), (2, None, "")]
    )
    assert (
        count_rows_by(extract_main_text(pages_df), "page_id", "url", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_job_extracts_article_element_from_every_page(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(page_texts(spark, sample_dir), expected)
