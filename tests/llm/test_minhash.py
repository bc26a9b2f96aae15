"""Test MinHash near-duplicate clustering against all-pairs Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.components import connected_components
from tallyworks.llm.minhash import (
    MinHashConfig,
    near_duplicates,
    remove_near_duplicates,
    shingle_sets,
    signatures,
)
from tests.llm.plain import cluster_by_jaccard, find_connected_components
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose
from tests.support import assert_rows_equal


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_connected_components_on_chain_star_and_random_graphs(spark, tiny_tasks):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 160))]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    components_df = connected_components(
        create_df(
            spark, [*edges, *edges[:5], (300, 300), (301, None)], "a bigint, b bigint"
        )
    )
    assert_rows_equal(
        components_df,
        [
            pair
            for pair in find_connected_components(range(300), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        make_numbered_text(1000 * pair + shift, 1000 * pair + shift + 94)
        for pair in range(300)
        for shift in (0, 10)
    ]
    minhashes = signatures(shingle_sets(pa.array(texts), 5), MinHashConfig())
    agreement = (minhashes[::2] == minhashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 160), rel=0.15)


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    long_text = prose(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, make_numbered_text(0, 104)),
        (51, make_numbered_text(0, 89)),
        (52, make_numbered_text(1000, 1104)),
        (53, make_numbered_text(1000, 1088)),
        *(
            (70 - step, make_numbered_text(2000 + 7 * step, 2104 + 7 * step))
            for step in range(8)
        ),
        (80, "ONE"),
        (81, long_text),
        (82, f"{long_text} and a tail"),
        (83, long_text[:100_000]),
        (None, "one"),
        (90, "twice the same row"),
        (90, "twice the same row"),
        (90, "another text under that id"),
        (91, "Another text under that ID"),
    ]
    expected = cluster_by_jaccard(rows, 85)
    assert {(51, 85, 50, False), (53, 84, 53, True), (70, 100, 63, False)} <= set(
        expected
    )
    assert_rows_equal(
        near_duplicates(documents(spark, rows), MinHashConfig(similarity=0.85)),
        expected,
    )


def test_finds_all_duplicates_in_groups_much_larger_than_block_size(spark):
    rng = random.Random(2)
    template = prose(2, 200)
    passage = prose(3, 150)
    texts = [apply_random_edits(template, rng.randint(1, 6), rng) for _ in range(120)]
    texts += [f"{passage} {prose(100 + n, rng.randint(8, 60))}" for n in range(80)]
    texts += [apply_random_edits(text, 1, rng) for text in rng.sample(texts, 30)] + [
        prose(4, 50)
    ] * 100
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = cluster_by_jaccard(rows, 85)
    assert {1, 2, 100} < set(Counter(row[2] for row in expected).values())
    assert_rows_equal(
        near_duplicates(
            documents(spark, rows), MinHashConfig(similarity=0.85, block_sets=12)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [
        (1, make_numbered_text(0, 104)),
        (5, "repeated"),
        (5, "other"),
        (6, None),
        (7, None),
        (None, "no id"),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (2, make_numbered_text(0, 84)),
            (2, make_numbered_text(0, 84)),
            (5, "repeated"),
            (8, "Repeated"),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table_has_no_clusters(spark):
    assert_rows_equal(near_duplicates(documents(spark, [])), [])
