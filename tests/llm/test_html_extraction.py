"""Test CRF message passing against brute-force enumeration, and extraction on unseen synthetic pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    predict_main_texts,
    prior_weights,
    train_extractor,
)
from tallyworks.llm.tree_crf import Forest, edge_marginals
from tests.llm.support import create_df, prose, with_conflicting_columns
from tests.support import assert_rows_equal

MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS_HTML = "<article><p>{long}</p></article>" * 30
LAYOUTS = {
    "plain article": '<nav>{menu}</nav><div class="ad">{short}</div><article>{body}</article><footer>{short}</footer>',
    "furniture inside": (
        "<header><h1>Site</h1>{menu}</header><main><article>{body}<aside><p>{long}</aside>"
        '<form><label>Mail</label></form><section id="comments">'
        + COMMENTS_HTML
        + "</section></article><p>{short}</main>"
    ),
    "class names only": (
        '<div id="cookieNotice"><p>{long}</p></div><div class="wrap has-sidebar"><div class="top-menu">{menu}</div>'
        '<div class="post">{body}<div class="sponsored">{short}</div></div>'
        '<div class="sidebar"><p>{long}</p></div></div>'
    ),
    "page in a form": "<form><div>{menu}</div><main>{body}<p hidden>{short}</p></main><div>{short}</div></form>",
    "teasers": '<nav>{menu}</nav><div class="story">{body}</div><div><article><a href=x>Next</a></article></div>',
    "no hints": "<div>{menu}</div><div>{short}</div><div>{body}</div><div>{short}</div>",
    "unmarked comments": "<div><div>{body}</div><div>"
    + "<div><b>Ann</b><p>{long}</p></div>" * 5
    + "</div></div>",
    "table": "<table><tr><td>{menu}<td>{body}<tr><td>{short}</table>",
    "misleading class": '<article class="post comments-open">{body}</article><div id="comments">'
    + COMMENTS_HTML,
    "misleading wrapper": '<div class="sidebar-left"><article>{body}</article></div><div id="comments">'
    + COMMENTS_HTML,
    "titled teaser": '<div>{body}</div><div class="related"><article><h1>{short}</h1><p>{long}</article></div>',
    "form without headline": "<form><nav>{menu}</nav><article><h2>{title}</h2>{paragraphs}</article></form>",
    "comments as articles": "<nav>{menu}</nav><div>{body}</div><section>"
    + "<article><p>{long}</article>" * 4,
    "wrapped headline": "<div>{menu}</div><div><div><h1>{title}</h1></div><div>{paragraphs}</div></div><div>{short}",
    "header in a story": '<nav>{menu}</nav><div class="story"><header><h1>{title}</h1></header>{paragraphs}</div>',
    "headline before article": "<nav>{menu}</nav><main><h1>{title}</h1><article>{paragraphs}</article></main>",
    "site name before article": "<header><h1>Site</h1></header><article><p>{title}</p>{paragraphs}</article>",
    "menu in main": "<main><div>{menu}</div><div>{body}</div></main>",
    "flat": '<div>{menu}</div>{body}<div class="copyright">{short}</div>',
    "other names": (
        '<article aria-label="Share prices">{body}<div class="werbung">{short}</div>'
        '<div aria-label="Advertisement"><p>{short}</p></div><ol class="commentlist"><li>{long}</ol></article>'
    ),
}


def page(layout, seed):
    blocks = [
        prose(seed, 6),
        *(prose(seed * 100 + n, 3 + (seed + 41 * n) % 90) for n in range(3 + seed % 4)),
    ]
    blocks = [block.replace("\n", " ") for block in blocks]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    article = {
        "title": blocks[0],
        "paragraphs": paragraphs,
        "body": f"<h1>{blocks[0]}</h1>{paragraphs}",
    }
    content = layout.format(
        **article,
        menu=MENU_HTML,
        short=prose(seed + 5000, 9),
        long=prose(seed + 6000, 70),
    )
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{content}</body></html>",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    pages = [(page(LAYOUTS["plain article"], seed)[0],) for seed in range(60)] + [
        (None,),
        ("unmarked",),
    ]
    return train_extractor(
        label_by_markup(create_df(spark, pages, "html string"), sample_pages=50)
    )


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    tree = Forest(
        np.array([-1, 0, 1, 1, 0, 4]),
        np.array([0, 1, 2, 2, 1, 2]),
        rng.standard_normal((6, 2)),
    )
    weights = rng.standard_normal((2, 3, 3))
    nodes = np.arange(6)
    potentials = np.tensordot(tree.features, weights, 1)
    expected = np.zeros((6, 3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = nodes, np.append(states, 0)[tree.parents], states
        expected[edges] += np.exp(potentials[edges].sum())
    assert edge_marginals(Forest.of([tree, tree]), weights) == pytest.approx(
        np.vstack([expected / expected[0].sum()] * 2)
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_exact_article_from_unseen_pages_and_layouts(weights, name):
    htmls, articles = zip(*(page(LAYOUTS[name], seed) for seed in range(100, 130)))
    assert predict_main_texts(htmls, weights) == list(articles)


def test_learns_unmarked_boilerplate_from_manual_labels(spark):
    layout = "<div>{body}<ul><li>{short}</li></ul></div>"
    weights = train_extractor(
        create_df(
            spark,
            [page(layout, seed) for seed in range(30)],
            "html string, main_text string",
        )
    )
    html, article = page(layout, 77)
    assert (
        predict_main_texts([html], weights)
        == [article]
        != predict_main_texts([html], prior_weights())
    )


def test_samples_only_labelled_pages_when_labels_are_sparse(spark):
    labelled_rows = [page(LAYOUTS["plain article"], seed) for seed in range(8)]
    schema = "html string, main_text string"
    pages_df = create_df(
        spark,
        [*labelled_rows, *((f"<p>Page {number}", None) for number in range(3000))],
        schema,
    )
    assert_rows_equal(label_by_markup(pages_df, sample_pages=10), labelled_rows)
    assert label_by_markup(pages_df, sample_pages=5).dropna().count() == 5
    assert np.array_equal(
        train_extractor(pages_df, 5),
        train_extractor(create_df(spark, labelled_rows, schema), 5),
    )


def test_trains_on_large_pages_within_total_node_limit(spark):
    layout = (
        "<div>{body}<ul><li>{short}</li></ul></div><nav>"
        + "<p><a href=x>Link</a></p>" * 2100
        + "</nav>"
    )
    pages_df = create_df(
        spark,
        [page(layout, seed) for seed in range(4)],
        "html string, main_text string",
    ).repartition(3)
    single_page_weights = train_extractor(pages_df, sample_pages=1)
    assert not np.array_equal(single_page_weights, prior_weights())
    assert np.array_equal(
        train_extractor(pages_df, sample_nodes=2000), single_page_weights
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p>a &amp; b &lt;p&gt; &#233;&#x1F600;&copy; &amp;amp; &bogus;",
            "a & b <p> é😀© &amp; &bogus;",
        ),
        (
            "<p> one\n\t two<br>three <b>fo</b>ur <a href=x>link</a>.</p>",
            "one two three four link.",
        ),
        (
            "<P><b>open<p>next</b></i></div>more<UL><li>a<li>b</UL>tail",
            "open\nnextmore\na\nb\ntail",
        ),
        (
            'a<script>s="</p><p>no"</script>b<style>p{}</style><!-- <p>no -->c<![if x]>d',
            "abcd",
        ),
        (
            '<header><h1>Title</h1></header><p title="a>b">1 < 2</p><footer>Share</footer>',
            "Title\n1 < 2",
        ),
        (
            "<p>Sources</p><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul>",
            "Sources\none\ntwo\nthree",
        ),
        ("<p>kept</p><a href='cut off", "kept"),
        ("<p>kept</p><!-- never <b>closed", "kept"),
        pytest.param("<div>" * 3000 + "deep", "deep", id="deep nesting"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="overlong references"
        ),
        ("", ""),
    ],
)
def test_handles_markup_character_references_and_whitespace(weights, inside, text):
    assert predict_main_texts(
        [f"<nav>{MENU_HTML}</nav><article>{inside}"], weights
    ) == [text]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ /> <p> </p> <b> <li> <svg> <script> <article> </body> <! <![ <? -- & &# ; " = a 9'.split()
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    (text,) = predict_main_texts(["".join(fragments)], prior_weights())
    assert text == text.strip()


def test_handles_null_empty_duplicate_and_large_pages(spark, weights):
    long_page = "<article>" + "<p>twelve chars</p>" * 120_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "bare text"),
        (2, "u", "bare text"),
        (3, "u", long_page),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    ).selectExpr("*", "1 AS text")
    expected_texts = [
        "",
        "",
        "bare text",
        "bare text",
        "\n".join(["twelve chars"] * 120_000),
    ]
    result_df = extract_main_text(pages_df, weights).select("page_id", "url", "text")
    assert_rows_equal(
        result_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )


def test_training_on_empty_table_returns_prior_weights(spark):
    pages_df = create_df(spark, [], "html string")
    with pytest.warns(UserWarning, match="untrained"):
        assert np.array_equal(
            train_extractor(label_by_markup(pages_df)), prior_weights()
        )
    assert_rows_equal(extract_main_text(pages_df, prior_weights()), [])
