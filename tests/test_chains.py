"""Test record linkage and pagination against reference results computed in pure Python."""

from __future__ import annotations

from random import Random

from tallyworks.operators.linking import group_linked_records
from tallyworks.operators.paging import flatten_pages
from tests.support import assert_rows_equal


def test_group_linked_records_finds_connected_components(spark, any_task_size):
    components = [
        [(f"chain {i // 2}", f"chain {(i + 1) // 2}") for i in range(90)],
        [("hub", f"spoke {i}") for i in range(40)] + [("hub", None)],
        [
            ("ring a", "ring x"),
            ("ring a", "ring y"),
            ("ring b", "ring y"),
            ("ring b", "ring x"),
        ],
        [("same text", None)],
        [(None, "same text")],
        [(None, None)],
        [(None, None)],
    ]
    ids = iter(Random(4).sample(range(2**62, 2**62 + 1000), 200))
    component_rows = [
        [(next(ids), *link_keys) for link_keys in component] for component in components
    ]
    records_df = spark.createDataFrame(
        [row for component in component_rows for row in component],
        "id bigint, p string, q string",
    )
    expected = [
        (row[0], min(component)[0], len(component))
        for component in component_rows
        for row in component
    ]
    assert_rows_equal(group_linked_records(records_df, "id", ["p", "q"]), expected)


def _follow_page_chains(pages):
    token, visited, entries = None, [], []
    while token in pages and token not in visited:
        visited.append(token)
        token, items = pages[token]
        entries += [(len(visited), item) for item in items]
    return entries


def test_flatten_pages_follows_tokens_to_last_reachable_page(spark, any_task_size):
    def make_chain(length, last_next_token=None):
        tokens = [None, "", *(f"t{(page * 37) % 101}" for page in range(2, length))][
            :length
        ]
        next_tokens = [*tokens[1:], last_next_token]
        return {
            token: (next_tokens[page], [f"item {page}", None][: page % 3])
            for page, token in enumerate(tokens)
        }

    broken_chain = make_chain(30)
    del broken_chain["t20"]
    listings = {
        "whole": make_chain(33),
        "short": make_chain(3),
        "loops back": make_chain(21, last_next_token="t74"),
        "points at itself": make_chain(2, last_next_token=""),
        "lost page": broken_chain,
        "no first page": {
            token: page for token, page in make_chain(12).items() if token is not None
        },
        "stray page": make_chain(10) | {"stray": ("t74", ["never listed"])},
    }
    rows = [
        (name, token, *page)
        for name, pages in listings.items()
        for token, page in pages.items()
    ]
    pages_df = spark.createDataFrame(
        rows, "name string, token string, next_token string, items array<string>"
    )
    expected = [
        (name, pos, *entry)
        for name, pages in listings.items()
        for pos, entry in enumerate(_follow_page_chains(pages), 1)
    ]
    assert_rows_equal(flatten_pages(pages_df, ["name"]), expected)
