"""Test main-text extraction on synthetic HTML pages built around a known article."""

from html import escape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sort_rows, generate_sentence
from tillstar.llm.html_blocks import parse_blocks
from tillstar.llm.html_extraction import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    extract_page_text,
)

FIRST, SECOND, OTHER = (generate_sentence(Random(seed), 70) for seed in range(3))
ARTICLE = [
    "The title",
    "A short start.",
    FIRST,
    "Fish & <chips>",
    "A heading",
    SECOND,
    "The end.",
]
TAGS = ["h1", "p", "p", "p", "h2", "p", "p"]
BODY = "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in zip(TAGS, ARTICLE))
LINKS = "<ul>" + '<li><a href="/">Home page</a>' * 4 + "</ul>"
HEAD = '<head><title>Site</title><style>p{}</style><script>var t="</p><p>x";</script></head>'
FUZZ_FRAGMENTS = (
    *"<>&;/! -[='",
    "<p>",
    "</p>",
    "<li>",
    "<h2>",
    "<![",
    "<svg>",
    "&#" + "9" * 5_000,
    FIRST,
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="ad">{OTHER}</div>
        <main><article>{BODY}<h3>Comments</h3><article><p>{OTHER}</p></article></article>
        <div><p>{OTHER}</p></div></main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="post">{BODY}</div><div id="comments"><p>{OTHER}</p></div>
        <form><label>{OTHER}</label><input><button>Send</button></form></div>""",
    "bare divs": f"""<div>{LINKS}</div><div>Buy now</div><div>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div><div>&copy; Site</div>""",
    "unmarked comments": f"<div>{LINKS}</div><div>{BODY}</div><div><b>Ann</b><p>{OTHER}</p></div>",
    "flat": f'<div><a href="/">Home</a></div>{BODY}<div><a href="/">Imprint</a></div>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Site</table>",
    "misleading class": f"""<div class="layout sidebar-left"><div class="sidebar">{OTHER}</div>
        <div class="post comments-open">{BODY}</div></div><p>Made in Alba</p>""",
    "inside a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html>{HEAD}<body><!-- <p>note -->{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == ARTICLE


def test_first_pass_labels_blocks_by_links_length_and_stop_words():
    keywords = " ".join(["cheap shoes"] * 30)
    page = f'<p>{FIRST}<p>{FIRST[:120]}<p>Short.<p><a href="/">{FIRST}</a><div>{keywords}</div>'
    labels = [BlockRules().label(block) for block in parse_blocks(page)]
    assert labels == [
        BlockLabel.GOOD,
        BlockLabel.NEAR_GOOD,
        BlockLabel.AMBIGUOUS,
        BlockLabel.BAD,
        BlockLabel.KEYWORDS,
    ]


def test_classifies_short_blocks_by_adjacent_blocks():
    link = '<p><a href="/">Home</a>'
    page = f"{link}<p>Among links{link}<p>{FIRST}<p>Among prose<p>{SECOND}"
    assert extract_page_text(page).split("\n") == [FIRST, "Among prose", SECOND]


def test_keeps_article_blocks_without_stop_words_and_drops_ads():
    page = f"""<article><header><h1>Hi</h1><p>by Ann</p></header>
        <p><b>un<i>closed</i>\n&#x41;&eacute;
        <br>next<p>x$$$ y###</p><div class="ad">{OTHER}</div>
        <p>one<br> <br>two<span hidden>no</span>
        <div><h3>See also</h3>{LINKS}</div></article><footer>end"""
    assert extract_page_text(page) == "Hi\nunclosed Aé next\nx$$$ y###\none\ntwo"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(frame):
    long_html = f"<p>{FIRST}</p>" * 3_000
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", LINKS),
        (4, "u", "<div>" * 20_000 + long_html),
    ]
    pages += [(None, "u", BODY)] * 2
    schema = "page_id long, url string, html string, text string, n_chars string"
    texts = ["", "", "", "\n".join([FIRST] * 3_000), *["\n".join(ARTICLE)] * 2]
    result = extract_main_text(
        frame(schema, *((*page, "x", "y") for page in pages))
    ).collect()
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert sort_rows(result) == sort_rows(expected)
    assert extract_main_text(frame(schema)).collect() == []
