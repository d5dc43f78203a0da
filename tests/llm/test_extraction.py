"""Test that the extractor keeps the main content and removes boilerplate, including on held-out pages."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventgate.llm.dom import parse_pages
from eventgate.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_default_extractor,
)
from eventgate.llm.layouts import generate_synthetic_pages
from eventgate.queries.datasets import read
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
)

FIRST_PARAGRAPH = "The river rose for three days, and by Sunday the lower meadows lay under a foot of brown water."
SECOND_PARAGRAPH = "Farmers moved their cattle to the ridge, where the grass is thin but the ground stays dry all year."
THIRD_PARAGRAPH = "The council will meet next week to decide whether the old dyke should be raised or given up."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><h2>What next</h2><p>{THIRD_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "What next", THIRD_PARAGRAPH]
)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport and leisure</a></ul>'
READER_COMMENT = "<p>I have lived here for forty years and never saw the like of it, not even as a child.</p>"
PAGES = [
    f"""<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><div class=cookie-bar>We use cookies.</div>
    <main><article><header><h1>Flood</h1></header>{BODY}<div class="share">{LINKS}</div></article>
    <section id=comments><h3>Comments</h3><article>{READER_COMMENT * 3}</article></section></main>
    <aside>{LINKS}</aside><footer><p>Printed on recycled pixels.</p></footer>""",
    f"""<div id=topMenu>{LINKS}</div><div class="page has-sidebar"><div class=post><h1>Flood</h1>
    <div class=entry-content><div class=adSlot>Buy boots today and save!</div>{BODY}</div></div>
    <div class=commentList>{READER_COMMENT * 8}</div><form><label>Join our list</label><input></form></div>""",
    f"""<div class=c1>{LINKS}</div><div class=c2><div class=c3><h1>Flood</h1>{BODY}</div>
    <div class=c4><h3>More</h3>{LINKS}</div></div><div class=c5>Made in a shed</div>""",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_default_extractor(
        read(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    )


def extract_text_blocks(page):
    return [text for text in parse_pages([page.encode()]).texts if text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n c</p>", ["a&b <i> éA c"]),
        ("<p><b>one<br><p>two<br>lines<br><br>three", ["one", "two lines", "three"]),
        (
            '<title>t</title><p>a<script>"</p>"</script><!-- c -->b<i>c</i><style>x</style>',
            ["abc"],
        ),
        (
            "<div>a<p>b</p>c<button>x</div>d<p hidden>x<p style='display: none'>x<p>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "</div></p><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><![odd]>f",
            list("abcdef"),
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, expected):
    assert extract_text_blocks(page) == expected


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(-4, 4)), min_size=2, max_size=9)
)
def test_decode_tree_returns_optimal_consistent_labeling(nodes):
    parents = [
        parent_seed % max(node, 1) for node, (parent_seed, _) in enumerate(nodes)
    ]
    log_odds = [float(odds) for _, odds in nodes]
    is_text = [node not in parents for node in range(len(nodes))]

    def is_consistent(labels):
        content_parents = {
            parents[node] for node in range(1, len(labels)) if labels[node]
        }
        return all(
            is_text[node] or labels[node] == (node in content_parents)
            for node in range(len(labels))
        )

    candidates = filter(
        is_consistent, itertools.product([False, True], repeat=len(nodes))
    )
    actual = decode_tree(parents, is_text, log_odds)
    assert is_consistent(actual)
    assert sum(itertools.compress(log_odds, actual)) == max(
        sum(itertools.compress(log_odds, labels)) for labels in candidates
    )


def test_extracts_article_with_or_without_semantic_markup(spark, model):
    result = extract_main_text(
        spark.createDataFrame([(page,) for page in PAGES], "html string"), model
    )
    assert "Exchange" not in get_physical_plan(result)
    assert [row.text for row in result.collect()] == [ARTICLE] * len(PAGES)


def test_held_out_sample_pages_are_extracted_exactly(spark, sample_dir, model):
    for row in extract_main_text(
        read(spark, sample_dir, "pages").filter("page_id % 2 = 1"), model
    ).collect():
        parts = re.split(
            r"<[^>]*>", row.html.partition("<article>")[2].partition("</article>")[0]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 400, first_seed=10**6), model
    ).collect()
    actual, expected = (
        {
            (page, block)
            for page, row in enumerate(rows)
            for block in row[column].split("\n\n")
        }
        for column in ("text", "main_text")
    )
    n_correct, n_actual, n_expected = (
        sum(len(block) for _, block in blocks)
        for blocks in (actual & expected, actual, expected)
    )
    assert n_correct > 0.97 * n_actual and n_correct > 0.97 * n_expected


def test_handles_edge_case_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article>{BODY * 5000}</article>"
    deep_page = f"{'<div>' * 20_000}<article><h1>Flood</h1>{BODY}"
    rows = [(1, long_page), (2, deep_page), (3, f"<nav>{LINKS}</nav>"), *EDGE_CASE_ROWS]
    result = extract_main_text(documents(spark, rows), model, html="text")
    texts = {
        row.doc_id: row.text for row in collect_and_check_passthrough(result, len(rows))
    }
    assert (
        texts[1] == "\n\n".join(extract_text_blocks(long_page)) and texts[2] == ARTICLE
    )
    assert texts[3] == texts[9001] == texts[9002] == texts[9003] == ""
    collect_and_check_passthrough(
        extract_main_text(documents(spark, []), model, html="text"), 0
    )
