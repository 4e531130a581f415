"""Tests for HTML main text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.prose import generate_text, generate_words
from touchline.llm.html_text import extract_main_text, main_text

FIRST, SECOND, THIRD = (", ".join(generate_words(seed, 12)) + "." for seed in range(3))
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
NOISE_HTML = "".join(
    f"<p>{', '.join(generate_words(seed, 40))}</p>" for seed in range(10, 16)
)
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}, {word}</a>' for word in generate_words(20, 30)
)
COMMENTS_HTML = "".join(
    f"<div><div><a href=/u>Reader {n}</a> wrote:</div><p>{', '.join(generate_words(n, 60))}</div>"
    for n in (30, 31)
)
MARKUP_FRAGMENTS = "< > </ <! <? <p> </p> <li> <td> <a> <nav> </nav> <main> <h1> <script> & &# = ' a -- [".split()

LAYOUTS = {
    "landmarks": f"""<html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header><h1>Site</h1></header><nav>{NOISE_HTML}</nav><div class="ad">Buy, buy</div>
        <main><article><header><h1>Title</h1></header>{ARTICLE_HTML}<footer>By me</footer></article>
        <section id="comments"><article>{NOISE_HTML}</article></section></main><aside>{NOISE_HTML}</aside><footer>©</footer>""",
    "class_names": f"""<body class="comments-open"><div id="cookieNotice">{NOISE_HTML}</div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><p>{FIRST}<span class="share-link">Share</span></p>
        <div class="ad-slot">Buy</div>
        <p>{SECOND}<form><p>Subscribe<input></form><p>{THIRD}</div><div class="sidebar">{NOISE_HTML}</div></div>""",
    "no_hints": f"""<div><ul>{LINKS_HTML}</ul></div><div><p>We use biscuits.</div><div><h1>Title</h1>{ARTICLE_HTML}
        <ul><li><a href=1>More</a><li><a href=2>Less</a></ul></div><div>All rights reserved</div>""",
    "split_in_siblings": f"""<ul>{LINKS_HTML}</ul><div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}</div><div>Advert</div>
        <div><div><p>{THIRD}</div></div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><b>Title</b><br>{FIRST}<br><br>{SECOND}<br>{THIRD}
        <tr><td>Imprint</table>""",
    "inside_a_form": f"<form><div role=navigation>Home</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "mostly_a_quotation": f"""<article><h1>Title</h1><div><blockquote><p>{FIRST}<p>{SECOND}</blockquote></div>
        {THIRD}</article>""",
    "unnamed_comments": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div><h2>Two answers</h2>{COMMENTS_HTML}</div>",
    "nested_comment": f"<article><h1>Title</h1>{ARTICLE_HTML}<article><p>Well said, well said</article></article>",
    "empty_promises": f"""<div class="post-date">Today</div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><article>Also</article><article>Next</article></div>""",
    "hidden_parts": f"""<article>Title<div hidden>{NOISE_HTML}</div><p style="display: none">No{ARTICLE_HTML}<!-- <p>No -->
        <noscript><p>No</noscript><svg><text>No</text></svg></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == f"Title {FIRST} {SECOND} {THIRD}"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &lt;p&gt; &#233;&#x1F600; </p>",
            "a b &amp; <p> é😀",
        ),
        (
            "<p>un<b>believ</b><a href=x>able</a> but<br>true<p><b>and<p>more",
            "unbelievable but true and more",
        ),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            f"<div class=ad>{NOISE_HTML}</div><article><p>Hi</article><div>{FIRST}</div>",
            "Hi",
        ),
        (f"<div class=ad>{NOISE_HTML}</div><article></article>", ""),
        (f"<ul>{LINKS_HTML}</ul>", ""),
        (
            "<article><p>Twice<p>Twice<p><a href=x>Source</a></article>",
            "Twice Twice Source",
        ),
        ("<div><div><p>One</div>.</div><div><div><p>Two</div>.</div>", "One ."),
        ("</div></p><p>a<![endif]><![ x]>b &#" + "9" * 5000 + ";", "ab \ufffd"),
        ("<article><p>Cut off<a href=", "Cut off"),
        ("<article><p>Cut off</", "Cut off"),
        ("<article><p>Cut off<!-- never <b>closed", "Cut off"),
        ("<article><p>Cut off<script>never(", "Cut off"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_from_small_pages(html, text):
    assert main_text(html) == text


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row_without_shuffle(table):
    nested_page = "<div>" * 50_000 + "Deep" + "</span>" * 50_000
    long_page = f"<p>{generate_text(1, 20)}" * 20_000
    records = [
        (None, "<p>No id"),
        (1, None),
        (2, ""),
        (3, nested_page),
        (4, long_page),
        (5, "<p>Same"),
        (5, "<p>Same"),
    ]
    pages = table("page_id bigint, html string", records).selectExpr("*", "7 AS text")
    extracted = extract_main_text(pages)
    expected_texts = [
        "No id",
        "",
        "",
        "Deep",
        " ".join([generate_text(1, 20)] * 20_000),
        "Same",
        "Same",
    ]
    assert collect_sorted_rows(extracted) == [
        (page_id, text) for (page_id, _), text in zip(records, expected_texts)
    ]
    assert "Exchange" not in physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()
