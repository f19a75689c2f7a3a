"""Tests for main-text extraction on synthetic pages with different layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.frames import create_local_df
from larder.llm.intake.main_text import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import random_text, with_conflicting_columns

TITLE = "A title"
PARAGRAPHS = [
    random_text(1, 70),
    "Yes.",
    random_text(2, 45),
    random_text(3, 90),
    "The end.",
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 4)}</a>" for n in range(8))
    + "</ul>"
)
FILLER_TEXT = random_text(9, 400)
COMMENTS_HTML = "".join(
    f"<div class='r7'><b>guest{n}</b><p>{random_text(n, 30)}</p></div>"
    for n in range(20, 32)
)
FRAGMENTS = [
    *"<>/&;\"' a\0",
    *"<p> </p> <![ <!-- <td> </> </div> <article> <h1> <script> &# <nav/> </body> <li>".split(),
    *("<a href>", "<div class>"),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>{TITLE}</h1>
        <p>By someone</p></header>{BODY}<footer>Filed under tea</footer></article>
        <section id="comments"><article><p>{FILLER_TEXT}</p></article></section></main>
        <aside><p>{FILLER_TEXT}</p></aside><footer>{random_text(8)}</footer>""",
    "named blocks": f"""<div class="cookieNotice">{random_text(8)}</div><div id="menu">{LINKS}</div>
        <div class="post has-sidebar">{ARTICLE_HTML}<div class="ad-slot">{random_text(7)}</div></div>
        <div class="comment-list"><p>{FILLER_TEXT}</p></div><div id="footer">{random_text(6)}</div>""",
    "named headers": f"""<div class="site-header"><h1>Site</h1></div><div class="post">
        <div class="post-header"><h1>{TITLE}</h1></div><div class="post-body">{BODY}</div></div>""",
    "long nameless remark": f"<div class='a'>{ARTICLE_HTML}</div><div class='b'><p>{FILLER_TEXT}</p></div>",
    "meaningless names": f"""<div class="a1">{LINKS}</div><div class="b2">{random_text(8, 15)}</div>
        <div class="c3"><div class="d4">{ARTICLE_HTML}</div>
        <div class="e5">{LINKS}<p>{random_text(7, 25)}</p></div>
        </div><div class="g6"><h3>Voices</h3>{COMMENTS_HTML}</div><div class="f6">{random_text(6, 12)}</div>""",
    "bare blocks": f"""<div>{LINKS}</div><div>{random_text(8, 15)}</div><div>{ARTICLE_HTML}</div>
        <div>{LINKS}</div><div>{random_text(6, 12)}</div>""",
    "table": f"""<table><tr><td colspan=2>Welcome<tr><td>{LINKS}<td>{ARTICLE_HTML}
        <tr><td colspan=2>{random_text(6, 12)}</table>""",
    "blocks as paragraphs": f"{LINKS}<div><h1>{TITLE}</h1>"
    + "".join(f"<div class='t'>{text}</div>" for text in PARAGRAPHS)
    + f"</div>{LINKS}<div>Imprint</div>",
    "line breaks": f"{LINKS}<div><h1>{TITLE}</h1>{'<br><br>'.join(PARAGRAPHS)}</div>{LINKS}",
    "split by an advert": f"""{LINKS}<div><h1>{TITLE}</h1><div class="part">
        <p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div><div class="x9"><a href="/buy">Buy now</a></div>
        <div class="part"><p>{"<p>".join(PARAGRAPHS[2:])}</div></div>{LINKS}""",
    "all in a form": f"""<form><nav>{LINKS}</nav>
        <div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div></form>""",
    "flat": f"{LINKS}{ARTICLE_HTML}<hr><div><a href='/'>Home</a> | <a href='/a'>About</a></div>",
    "teasers": f"""<div>{ARTICLE_HTML}</div><div><article><h2><a href="/1">More</a></h2>
        <p>{random_text(8, 20)}</p></article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='</p><p>no'</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize("tag", ["article", "div class='post'", "div"])
def test_keeps_short_blocks_between_paragraphs_unless_marked_as_boilerplate(tag):
    short_texts = ["A caption.", random_text(4, 12), *(f"x = {n}" for n in range(12))]
    blocks = (
        "".join(f"<div>{text}</div>" for text in short_texts)
        + "<div class='ad'>Buy now</div>"
    )
    page = f"{LINKS}<{tag}>{ARTICLE_HTML}{blocks}{BODY}</{tag.split()[0]}>{LINKS}"
    assert main_text(page) == " ".join([ARTICLE, *short_texts, *PARAGRAPHS])


@pytest.mark.parametrize("tag", ["article", "main", "div class='post'"])
def test_keeps_short_blocks_at_end_of_article(tag):
    page = f"{LINKS}<{tag}>{ARTICLE_HTML}<div>x = 1</div><div>y = 2</div></{tag.split()[0]}>"
    assert main_text(f"{page}<div>Imprint</div>") == f"{ARTICLE} x = 1 y = 2"


def test_normalises_inline_markup_entities_and_whitespace():
    page = """<article><h1> Caf&eacute;\n&amp;lt;</h1><p>un<b>bro</b>ken <a href=/>link</a>,
        <!-- no -->a<br>b &#x1F600;<span hidden>no<span>no</span>no</span> end
        <ul><li>one<li>two</ul>"""
    assert main_text(page) == "Café &lt; unbroken link, a b 😀 end one two"


def test_removes_hidden_elements_without_splitting_words_and_keeps_highlighted_code():
    page = (
        "<p>un<script>no</script>broken<pre>x <span class='comment'># kept</span></pre>"
    )
    assert main_text(f"<body style='display:none'>{page}") == "unbroken x # kept"


@pytest.mark.parametrize(
    "page", ["", " ", "<p></p>", LINKS, f"<nav>a</nav><footer>{FILLER_TEXT}</footer>"]
)
def test_returns_empty_string_for_page_without_article(page):
    assert main_text(page) == ""


def test_long_and_deeply_nested_pages_are_not_truncated():
    paragraphs = [f"{random_text(seed, 40)} &" for seed in range(3_000)]
    page = "".join(f"<p>{text}amp;</p>" for text in paragraphs)
    assert main_text(page) == " ".join(paragraphs)
    assert main_text("<div>" * 20_000 + FILLER_TEXT) == FILLER_TEXT
    assert main_text("<ul><li>nested item" * 20_000).count("nested item") == 20_000


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_keeps_single_low_density_line_but_not_longer_runs():
    ratios = np.array([0, 0, 0, 0, 5, 5, 0, 5, 5, 0, 0, 0, 2, 0, 0], float)
    smoothed = gaussian_smooth(ratios, 1.0)
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, None), (1, "<p>é😀"), (1, "<p>é😀"), (2, "")]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string"), "text", "n_chars"
    )
    extracted_df = extract_main_text(pages_df).drop("html")
    assert collect_sorted_rows(extracted_df) == [
        (None, "", 0),
        (1, "é😀", 2),
        (1, "é😀", 2),
        (2, "", 0),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
