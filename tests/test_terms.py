"""Tests for stop word removal and word counts on short texts."""

from __future__ import annotations

import pytest

from tallyworks.operators.terms import remove_stopwords, term_frequencies, word_counts
from tests.support import assert_rows_equal


@pytest.fixture
def stop_words(spark):
    rows = [
        ("the", "english"),
        ("it", "english"),
        ("Part", "custom"),
        ("two words", "custom"),
    ]
    return spark.createDataFrame(rows, "word string, list_name string")


def test_remove_stopwords_requires_exact_token_match(spark, stop_words):
    rows = [(1, "the The\N{NO-BREAK SPACE}the, Part two words"), (2, "the"), (3, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    expected = [
        (1, position, word)
        for position, word in enumerate(["The", "the,", "two", "words"])
    ]
    assert_rows_equal(remove_stopwords(df, "text", stop_words, "id"), expected)


def test_word_counts_lowercases_and_removes_possessives_numbers_and_stop_words(
    spark, stop_words
):
    df = spark.createDataFrame(
        [("The cat's It's CAT 42 4x4 Part part, well-known",)], "text string"
    )
    expected = {"cat": 2, "4x4": 1, "part": 1, "well": 1, "known": 1}
    assert_rows_equal(word_counts(df, "text", stop_words), expected.items())


def test_term_frequencies_merges_plurals_only_with_singular_in_same_group(
    spark, stop_words
):
    df = spark.createDataFrame(
        [("a", "maps maps map glass glas"), (None, "maps s s")], "g string, text string"
    )
    expected = [
        ("a", "map", 3, 1.0, 1),
        ("a", "glas", 1, 1 / 3, 2),
        (None, "s", 2, 1.0, 1),
        (None, "maps", 1, 0.5, 2),
    ]
    assert_rows_equal(term_frequencies(df, "text", stop_words, k=2, by=["g"]), expected)
