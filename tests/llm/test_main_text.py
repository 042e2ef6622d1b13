"""Test min-cut against brute force, and main text extraction on synthetic pages with common layouts."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm.html_blocks import parse_page
from pledgebook.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from pledgebook.llm.min_cut import find_source_side
from tests.llm.corpus_rows import count_rows, generate_text, with_conflicting_columns

FIRST, SECOND, CHATTER = (
    f"{generate_text(count, seed=count)}." for count in (60, 45, 150)
)
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nYes\n\n{SECOND}"
PARAGRAPHS = f"<p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 5 + "</ul>"
COOKIE_NOTICE = "We use cookies to make this site work better for you."
SIDEBAR = f"<h3>About</h3><p>{COOKIE_NOTICE}</p>{LINKS}"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{COOKIE_NOTICE}</footer>",
    "class names": f"<div id=topNav>{LINKS}</div><div class='post'>{BODY}</div><div class='side-bar'>{CHATTER}</div>",
    "no marks": f"<div>{LINKS}</div><div>{COOKIE_NOTICE}</div><div>{BODY}</div><div><p>© Site</p></div>",
    "no container": f"{LINKS}{BODY}{LINKS}",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>© Site</table>",
    "long comments": f"<div>{BODY}</div><section id='comments'><article><p>{CHATTER}</p></article></section>",
    "unmarked comments": f"<div>{BODY}</div><div><h3>Replies</h3>"
    + f"<div><p>Ann</p><p>{SECOND}</p></div>" * 5,
    "comments inside": f"<article>{BODY}<div class='post-comments'><p>{CHATTER}</p></div></article>",
    "adverts inside": f"<main>{BODY.replace('<p>', f'<div class=ad>{COOKIE_NOTICE}</div><p>')}<form>{COOKIE_NOTICE}</form></main>",
    "links inside": f"<article>{BODY}{LINKS}</article><div><p>{CHATTER}</p></div>",
    "own header": f"<article><header><h1><a href='/'>Title</a></h1><p>By Ann</p></header>{PARAGRAPHS}</article>",
    "headline apart": f"<div>{LINKS}</div><h1>Title</h1><div>{PARAGRAPHS}</div><div>{COOKIE_NOTICE}</div>",
    "sections": f"<h1>Title</h1><section><p>{FIRST}<p>Yes</section><section><p>{SECOND}</section><div>{LINKS}</div>",
    "wrapped": f"<body class='sidebar'><form><div class='has-sidebar'>{BODY}</div><aside>{COOKIE_NOTICE}</aside></form>",
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}",
    "hidden": f"<article>{BODY}<p hidden>{COOKIE_NOTICE}<div style='display: none'>{COOKIE_NOTICE}</div><button>Like</button></article>",
    "one class for all": f"<div class=c>{BODY}</div><div class=c>{SIDEBAR}</div><div class=c>© Site</div>",
    "side box in main": f"<main><div>{BODY}</div><div>{SIDEBAR}</div></main>",
    "longer side box": f"<div>{BODY}</div><div>{SIDEBAR}<p>{CHATTER}</p><p>{CHATTER}</p></div>",
    "captioned comments": f"<article>{BODY}<section><h2>Comments (1)</h2><p>{CHATTER}</p></section></article>",
    "captioned links": f"<article>{BODY}<div><h3>Related stories</h3>{LINKS}</div></article>",
    "captioned advert": f"<article><h1>Title</h1><div><p>Advertisement</p>{PARAGRAPHS}</div></article>",
    "labelled advert": f"<article>{BODY}<div aria-label='Advertisement'>{COOKIE_NOTICE}</div></article>",
    "inline furniture": f"<article>{BODY}<span class='share-bar'><b>Tell</b> your friends</span></article>",
    "nested articles": f"<article>{BODY}<article><p>{CHATTER}</p></article></article>",
    "further articles": f"<article>{BODY}</article><section><article><p>{CHATTER}</p></article></section>",
    "invitation": f"<article>{BODY}<div><p>Get our weekly letter.</p><form><input></form></div></article>",
    "bare page": f"<a href='/'>Home</a> | <a href='/x'>About</a><hr>{BODY}<hr><p>© 2024 Site.</p>",
    "site name": f"<div><h1><a href='/'>Site</a></h1>{LINKS}</div><div><h2>Title</h2>{PARAGRAPHS}</div>",
    "header apart": f"<div class='page-header'><h1>Title</h1></div><div class='content'>{PARAGRAPHS}</div>",
    "header in no landmark": f"<header>{LINKS}</header><div><header><h1>Title</h1></header>{PARAGRAPHS}</div>",
}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_lowest_cost_labeling_with_smallest_source_side(
    terminal_capacities, edges
):
    def cost(labels):
        edge_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return edge_cost + sum(
            capacities[label] for capacities, label in zip(terminal_capacities, labels)
        ), sum(labels)

    assert tuple(find_source_side(*zip(*terminal_capacities), edges)) == min(
        product((False, True), repeat=7), key=cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_lists_tables_quotes_and_copyright_lines_in_article(container):
    table = "<table>" + "<tr><td>a<td>b" * 3 + "</table>"
    extra_html = f"<h2>Related work</h2><ul><li>one<li>two</ul><blockquote>so</blockquote>{table}<p>© Its author.</p>"
    expected = [
        ARTICLE_TEXT,
        "Related work",
        "one",
        "two",
        "so",
        *"ababab",
        "© Its author.",
    ]
    assert extract_page_text(
        f"<div>{LINKS}</div><{container}>{BODY}{extra_html}</{container}>"
    ) == "\n\n".join(expected)


def test_keeps_link_between_content_blocks_and_drops_isolated_link():
    link = "<p><a href='/x'>Source</a></p>"
    assert "Source" in extract_page_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    )
    assert extract_page_text(f"<article>{link}</article>") == ""


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<P> a&amp;b&nbsp;&#x1F600;\n<B>c</B>d<br>e &lt;p&gt; 1 < 2</P>",
            ["a&b 😀 cd e <p> 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT ><style>p{}</style><!-- <p>x -->a",
            ["a"],
        ),
        (
            "<p title='a>b'>a<p>b</div></b>c<hr>d<svg><text>x</text></svg><i",
            ["a", "bc", "d"],
        ),
        ("a<!-- never closed <p>x", ["a"]),
    ],
)
def test_parses_blocks_from_malformed_and_edge_case_html(markup, texts):
    assert [block.text for block in parse_page(markup).blocks] == texts


def test_decodes_character_references_of_any_length():
    (block,) = parse_page(f"&#{'0' * 5000}65;&#{'9' * 5000};&#0;&#1114109;").blocks
    assert block.text == "A\ufffd\ufffd\U0010fffd"


def test_extracts_long_and_deeply_nested_pages_without_truncation():
    assert (
        extract_page_text("<article>" + "<p>One more line." * 20_000).count(
            "One more line."
        )
        == 20_000
    )
    assert extract_page_text("<div>" * 20_000 + BODY) == ARTICLE_TEXT


def test_fitted_classifier_handles_all_layouts_and_edge_cases(spark):
    rows = [
        (page_id, name, markup)
        for page_id, (name, markup) in enumerate(LAYOUTS.items())
    ]
    edge_case_rows = [
        (100, None, None),
        (101, "", ""),
        (None, "menu", f"<nav>{LINKS}</nav>"),
    ]
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame(
        [*rows, rows[0], *edge_case_rows], schema
    ).coalesce(2)
    pages_df = with_conflicting_columns(pages_df.selectExpr("*", "1 AS text"))
    weights = fit_block_classifier(pages_df)
    assert list(weights) != list(PRIOR_WEIGHTS)
    expected = [(*row[:2], ARTICLE_TEXT) for row in [*rows, rows[0]]] + [
        (*row[:2], "") for row in edge_case_rows
    ]
    assert count_rows(extract_main_text(pages_df, weights)) == Counter(expected)

    empty_df = spark.createDataFrame([], schema)
    assert extract_main_text(empty_df, fit_block_classifier(empty_df)).isEmpty()
