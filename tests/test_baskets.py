"""Test basket concatenation, combination counts and frequent itemsets against brute-force enumeration."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import baskets, kernels
from tallyworks.operators.combinations import count_combinations, top_combinations
from tallyworks.operators.itemsets import frequent_itemsets
from tests.support import assert_rows_equal

COLUMNS = {"basket": "cart", "item": "good", "order": "line"}


def _make_carts():
    """Generate carts below, at and above the small-basket size limit, with a long tail of rare items."""
    rng = Random(5)
    items = (
        ["a"] * 40
        + ["b"] * 20
        + ["B", "c, d", "", None] * 5
        + [f"rare {i}" for i in range(12)]
    )
    sizes = [1, 2, 3, 4, 5] * 6 + [
        baskets.MAX_SMALL_BASKET_LINES,
        baskets.MAX_SMALL_BASKET_LINES + 20,
        150,
    ]
    return dict(
        enumerate(
            [rng.choices(items, k=size) for size in sizes] + [[None, None], [None] * 70]
        )
    )


CARTS = _make_carts()


def _lines(spark, carts):
    rows = [
        (cart, pos * 7, item)
        for cart, items in carts.items()
        for pos, item in enumerate(items)
    ]
    Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "cart int, line int, good string").coalesce(3)


def _count_itemsets_brute_force(size):
    non_null_items = (
        [item for item in items if item is not None] for items in CARTS.values()
    )
    return Counter(
        combo for items in non_null_items for combo in combinations(items, size)
    )


def test_concat_preserves_line_order_and_skips_nulls(spark, any_task_size):
    non_null_items = {
        cart: [item for item in items if item is not None]
        for cart, items in CARTS.items()
        if len(items) > 1
    }
    text_by_cart = {
        cart: "|".join(items) if items else None
        for cart, items in non_null_items.items()
    }
    per_cart_df = baskets.ordered_concat(
        _lines(spark, CARTS), **COLUMNS, separator="|", min_lines=2
    )
    assert_rows_equal(
        per_cart_df,
        [(cart, len(CARTS[cart]), text) for cart, text in text_by_cart.items()],
    )
    per_line_df = baskets.attach_group_concat(
        _lines(spark, CARTS), **COLUMNS, separator="|", min_lines=2
    )
    assert_rows_equal(
        per_line_df,
        [
            (cart, pos * 7, item, text_by_cart[cart])
            for cart in text_by_cart
            for pos, item in enumerate(CARTS[cart])
        ],
    )


@pytest.mark.parametrize("size", [2, 3])
def test_combination_counts_match_brute_force(spark, size, any_task_size):
    actual = count_combinations(_lines(spark, CARTS), **COLUMNS, size=size)
    assert_rows_equal(
        actual,
        [(*combo, count) for combo, count in _count_itemsets_brute_force(size).items()],
    )


@pytest.mark.parametrize(("size", "k"), [(2, 3), (3, 10), (3, 900)])
def test_pruning_preserves_top_combinations(spark, size, k):
    top_k = sorted(
        _count_itemsets_brute_force(size).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )[:k]
    actual = top_combinations(_lines(spark, CARTS), **COLUMNS, size=size, k=k)
    assert_rows_equal(
        actual, [(rank, *combo, count) for rank, (combo, count) in enumerate(top_k, 1)]
    )


def test_counts_are_exact_for_basket_with_trillions_of_triples(spark):
    run_length = 20_000
    item_col = F.when(F.col("id") < run_length, "a").otherwise("b")
    lines_df = spark.range(2 * run_length).select(
        F.lit(1).alias("cart"), F.col("id").alias("line"), item_col.alias("good")
    )
    mixed_count = math.comb(run_length, 2) * run_length
    same_item_count = math.comb(run_length, 3)
    expected = [
        (1, *"aab", mixed_count),
        (2, *"abb", mixed_count),
        (3, *"aaa", same_item_count),
        (4, *"bbb", same_item_count),
    ]
    assert_rows_equal(top_combinations(lines_df, **COLUMNS, size=3, k=10), expected)


def test_frequent_itemsets_match_brute_force(spark, any_task_size):
    rng = Random(2)
    carts = {
        cart: rng.choices([*"aabbcdefg", None], k=rng.randrange(1, 12))
        for cart in range(60)
    }
    carts |= {60: [*"abcdefg"] * 30 + [f"once {i}" for i in range(600)], 61: [None]}
    transactions = [
        distinct_items
        for items in carts.values()
        if (distinct_items := set(items) - {None})
    ]

    def compute_support(itemset):
        return sum(
            transaction.issuperset(itemset) for transaction in transactions
        ) / len(transactions)

    expected = [
        (
            list(itemset),
            round(support * len(transactions)),
            support,
            support / math.prod(map(compute_support, itemset)),
        )
        for size in range(2, 8)
        for itemset in combinations("abcdefg", size)
        if (support := compute_support(itemset)) >= 0.08
    ]
    assert max(len(row[0]) for row in expected) >= 4
    assert_rows_equal(
        frequent_itemsets(_lines(spark, carts), "cart", "good", 2, Fraction(8, 100)),
        expected,
    )


def test_triple_counts_are_correct_when_distinct_items_exceed_strip_size(monkeypatch):
    monkeypatch.setattr(kernels, "STRIP_ITEMS", 3)
    items = Random(1).choices("abcdefgh", k=40)
    names, counts = np.unique(items, return_counts=True)
    block = pd.DataFrame(
        [{"items": items, "names": names, "earlier": 0 * counts, "total": counts}]
    )
    actual = pd.concat(kernels.count_block_combinations(iter([block]), 3))
    assert {row[:3]: row[3] for row in actual.itertuples(index=False)} == Counter(
        combinations(items, 3)
    )
