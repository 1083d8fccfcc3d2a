"""Main text extraction. All pages are made up for the tests."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import stored_rows, count_row_occurrences, with_conflicting_columns
from threadlake.llm import queries
from threadlake.llm.corpus import read_table
from threadlake.llm.html_extraction import BlockClassifier, extract_main_text
from threadlake.llm.min_cut import min_cut_source_side

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields were under water."
LAST_PARAGRAPH = "Engineers expect the level to fall again before the end of the week, if the rain stops."
BOILERPLATE_TEXT = "This sentence is long and well formed, but it is no part of the article on this page."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{LAST_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nYes\n\n{LAST_PARAGRAPH}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
FRAGMENTS = [*"<>/!-[]&#;= a", *"<p> </p> <li> <td> <b> </b> <svg> </svg>".split()]

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>{BOILERPLATE_TEXT}</footer></article><section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article>
        </section></main><aside><p>{BOILERPLATE_TEXT}</p></aside><form><label>{BOILERPLATE_TEXT}</label></form>""",
    "classes": f"""<body class="sidebar"><div class="cookieBanner"><p>{BOILERPLATE_TEXT}</p></div>
        <div class="page has-sidebar"><div class="post-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><div class="content"><p>{BOILERPLATE_TEXT}</p></div></div></div>""",
    "no hints": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; Us. All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a> | Contact</table>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}<div>&copy; 2020 A Site</div>",
    "teaser": f"""<div id="content"><div class="entry-header"><h1>Flood</h1></div><p>{FIRST_PARAGRAPH}<p>Yes
        <p>{LAST_PARAGRAPH}</div><article><a href="/next">Another story</a></article>""",
    "form around all": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "furniture inside": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad">{BOILERPLATE_TEXT}</div><p>Yes<p hidden>{BOILERPLATE_TEXT}<p>{LAST_PARAGRAPH}</p>{MENU_HTML}</article>""",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def classifier(request, spark, corpus_dir):
    if request.param == "prior":
        return BlockClassifier()
    return BlockClassifier.train(read_table(spark, corpus_dir, "pages"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        )

    assert compute_cost(min_cut_source_side(unary_scores, edges)) == min(
        map(compute_cost, product((False, True), repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    assert classifier.main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_keeps_link_block_only_when_surrounded_by_content(classifier):
    link = '<p><a href="/report">The full report</a></p>'
    assert classifier.main_text(f"<div>{link}</div>") == ""
    assert "report" in classifier.main_text(
        f"<div>{ARTICLE_HTML}{link}{ARTICLE_HTML}</div>"
    )


def test_handles_markup_entities_and_whitespace(classifier):
    page = """<title>No</title><script>let end = "</p>";</script><![if old]><![?]><article>
        <p> One\n <b>bo</b>ld&nbsp;&amp;lt; &#x41;&eacute;<br>line<!-- no --></i>
        <style>p {}</style><noscript><p>No</p></noscript> goes on.<p>R&D &copy"""
    assert classifier.main_text(page) == "One bold &lt; Aé line goes on.\n\nR&D ©"
    assert classifier.main_text('<article><p>Cut off.</p><a href="/') == "Cut off."
    assert (
        classifier.main_text(f"<article><p>&#{'9' * 5000};")
        == "\N{REPLACEMENT CHARACTER}"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_returns_string_for_malformed_html(fragments):
    assert isinstance(BlockClassifier().main_text("".join(fragments)), str)


def test_extraction_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div><b>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, MENU_HTML),
        (5, nested_html),
    ]
    expected_texts = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "\n\n".join([FIRST_PARAGRAPH] * 5000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    result_df = extract_main_text(pages, BlockClassifier.train(pages))
    expected = Counter(
        (row[0], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert count_row_occurrences(result_df, "page_id", "text", "n_chars") == expected
    assert not extract_main_text(
        pages.limit(0), BlockClassifier.train(pages.limit(0))
    ).collect()


def test_extracts_articles_from_corpus_pages(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    expected = Counter()
    for page_id, url, page in stored_rows(data_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert count_row_occurrences(queries.page_texts(spark, data_dir)) == expected
