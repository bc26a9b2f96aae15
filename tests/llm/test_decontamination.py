"""Test suffix-array decontamination against a brute-force reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.decontamination import (
    ShardMatcher,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tallyworks.llm.suffix_array import sort_suffixes
from tallyworks.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_ITEMS = [
    *((number, prose(number, 40)) for number in range(12)),
    (3, prose(50, 15)),
    (20, "École"),
    (21, "astral, 𝒜"),
    (22, None),
    (23, " ... "),
    (24, "la " * 60),
    (None, prose(51, 12)),
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (
        30,
        f"{prose(100, 50)} {prose(1, 40).replace(' ', ' -- ')} {prose(101, 20)} {prose(10, 40)}",
    ),
    (31, " ".join(prose(2, 40).split()[5:15])),
    (32, " ".join(prose(4, 40).split()[5:14])),
    (33, " ".join(prose(4, 40).split()[14:20])),
    (34, f"{prose(3, 40)} {prose(50, 15)}"),
    (35, "LA " * 100),
    (35, "LA " * 100),
    (35, "same id, clean"),
    (None, prose(51, 12)),
    *((40 + number, prose(200 + number, 80)) for number in range(10)),
]


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(text, items, ngram_size):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, words_of(item)) for item_id, item in items):
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def find_common_runs(item, text):
    """Yield (length, item start, text start) for every common run of at least one word."""
    item, words = words_of(item), words_of(text)
    for i, j in (
        (i, j)
        for i in range(len(item))
        for j in range(len(words))
        if item[i] == words[j]
    ):
        yield next(
            n for n, (a, b) in enumerate(zip([*item[i:], 0], [*words[j:], 1])) if a != b
        ), i, j


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


@given(st.lists(st.integers(1, 3), max_size=80))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    symbols = [1, 2, 3, *symbols, 0]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("seed", range(30))
def test_shard_matcher_agrees_with_brute_force_on_repetitive_texts(seed):
    rng = random.Random(seed)
    texts, items = (
        [
            " ".join(rng.choices("abc", [seed + 1, 1, 0.1], k=rng.randint(0, 70)))
            for _ in range(4)
        ]
        for _ in range(2)
    )
    matcher = ShardMatcher(
        pa.array(texts), split_words(pa.array(items), NOT_ALPHANUMERIC)
    )
    expected_lengths = []
    for item in items:
        matches = [match for text in texts for match in find_common_runs(item, text)]
        expected_lengths += [
            max((n for n, i, _ in matches if i == start), default=0)
            for start in range(len(item.split()))
        ]
    assert matcher.matched.tolist() == expected_lengths
    for text, row in zip(texts, matcher.hits(10, pa.array(range(4))).to_pylist()):
        hit_positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], hit_positions, row["item_ids"]) == expected_hits(
            text, enumerate(items), 10
        )


@pytest.mark.parametrize("block_bytes", [10**6, 1200])
def test_detection_and_removal_handle_edge_cases_regardless_of_block_size(
    spark, block_bytes
):
    docs_df = documents(spark, DOCS)
    expected = [expected_hits(text, BENCHMARK_ITEMS, 10) for _, text in DOCS]
    result_df = find_contamination(
        docs_df, benchmark(spark), block_bytes=block_bytes
    ).drop("spans")
    assert_rows_equal(
        result_df,
        [
            (doc_id, n, len(hits), item_ids)
            for (doc_id, _), (n, hits, item_ids) in zip(DOCS, expected)
        ],
    )
    clean_df = remove_contaminated(docs_df, benchmark(spark), block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row, (_, hits, _) in zip(DOCS, expected) if not hits],
    )


def test_finds_longest_matches_across_shards(spark):
    docs = [row for row in DOCS if row[0] is not None]
    longest_by_item = {}
    for item_id, item in BENCHMARK_ITEMS:
        matches = [
            (-n, i, doc_id, j)
            for doc_id, text in docs
            for n, i, j in find_common_runs(item, text)
        ]
        longest_by_item[item_id] = sorted(matches + longest_by_item.get(item_id, []))[
            :1
        ]
    expected = [
        (item_id, -n, *location)
        for item_id, rows in longest_by_item.items()
        for n, *location in rows
    ]
    assert_rows_equal(
        longest_matches(
            documents(spark, docs).repartition(3), benchmark(spark), block_bytes=2000
        ),
        expected,
    )


def test_finds_long_item_at_end_of_large_document(spark):
    item = prose(7, 20_000)
    result_df = find_contamination(
        documents(spark, [(1, "x y " * 1_100_000 + item)]),
        benchmark(spark, [(5, item)]),
    )
    assert collect_rows(result_df) == [
        (1, 2_220_000, 20_000, [{"start": 2_200_000, "end": 2_220_000}], [5])
    ]


def test_empty_tables(spark):
    assert_rows_equal(find_contamination(documents(spark, []), benchmark(spark)), [])
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [])],
    )
    assert_rows_equal(
        longest_matches(documents(spark, [(1, "a b")]), benchmark(spark, [])), []
    )
