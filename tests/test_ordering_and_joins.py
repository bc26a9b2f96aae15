"""Tests for row numbering, ranking, deduplication and joins against plain Python reference results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import duplicates, joins, ordering
from tallyworks.operators.encoding import encode_categories
from tallyworks.operators.profiling import profile_columns, find_rows_with_nulls
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def skewed_rows():
    """Return ``(id, key, value)`` rows heavily skewed towards one key and one value."""
    rng = Random(3)
    keys = ["hot"] * 4 + ["a", "b", "", None]
    values = [5.0] * 4 + [None, -0.0, 0.0, -2.5, 1e300, 7.0]
    return [
        (row_id, rng.choice(keys), rng.choice(values))
        for row_id in rng.sample(range(-90, 900), 200)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "id bigint, key string, value double")


def test_row_numbers_within_groups(skewed, skewed_rows, any_task_size):
    def build_expected_row(row):
        group_ids = sorted(
            (other[0] for other in skewed_rows if other[1] == row[1]), reverse=True
        )
        return (*row, len(group_ids), group_ids.index(row[0]) + 1)

    actual = ordering.with_row_number(skewed, [F.desc("id")], ["key"], size_name="size")
    assert_rows_equal(
        actual.select(*skewed.columns, "size", "row_no"),
        map(build_expected_row, skewed_rows),
    )


@pytest.mark.parametrize("descending", [True, False])
def test_ties_share_a_rank_and_null_is_lowest(
    skewed, skewed_rows, descending, any_task_size
):
    sign = -1 if descending else 1
    sort_keys = {
        row_id: sign * (float("-inf") if value is None else value)
        for row_id, _, value in skewed_rows
    }
    expected = [
        (row_id, 1 + sum(other < key for other in sort_keys.values()))
        for row_id, key in sort_keys.items()
    ]
    assert_rows_equal(
        ordering.with_rank(skewed, "value", descending).select("id", "rank_no"),
        expected,
    )


def test_select_every_nth_row_matches_sorted_slice(skewed, skewed_rows, any_task_size):
    expected = list(enumerate(sorted(row[0] for row in skewed_rows)))[15::4]
    assert_rows_equal(
        ordering.select_every_nth_row(skewed, ["id"], 15, 4).select("row_pos", "id"),
        expected,
    )


def test_running_total_is_null_until_first_value_then_carries_forward(spark):
    df = spark.createDataFrame(
        [(0, None), (1, 1), (1, 2), (2, None), (3, 4)], "day int, amount int"
    )
    assert_rows_equal(
        ordering.running_total(df, [], "day", "amount", "total"),
        [(0, None), (1, 3), (2, 3), (3, 7)],
    )


def test_reindex_adds_missing_labels_and_drops_unlisted_labels(spark):
    counts = spark.createDataFrame([("b", 2), ("z", 9)], "label string, n int")
    actual = ordering.reindex(counts, "label", ["b", "a"], "place")
    assert_rows_equal(
        actual.select("place", "label", "n"), [(1, "b", 2), (2, "a", None)]
    )


def test_keep_first_and_find_duplicates_are_complementary(
    skewed, skewed_rows, any_task_size
):
    groups = {}
    for row_id, key, value in sorted(skewed_rows, key=lambda row: row[0]):
        groups.setdefault((key, value), []).append(row_id)
    deduplicated_df = duplicates.keep_first(skewed, ["key", "value"], ["id"])
    duplicates_df = duplicates.find_duplicates(skewed, ["key", "value"], "id")
    assert_rows_equal(
        deduplicated_df.select("id"), [(ids[0],) for ids in groups.values()]
    )
    expected = [
        (row_id, ids[0], row_num)
        for ids in groups.values()
        for row_num, row_id in enumerate(ids[1:], 2)
    ]
    assert_rows_equal(duplicates_df.select("id", "kept_id", "row_num"), expected)


def test_fill_nulls_uses_same_key_rows_and_skips_null_keys(spark):
    same_key_rows = [(1, "k", None), (2, "k", "b"), (3, "k", "B"), (4, "k", None)]
    rows = [*same_key_rows, (5, "lone", None), (6, None, None), (7, None, "x")]
    df = spark.createDataFrame(rows, "id int, key string, value string")
    actual = joins.fill_nulls_by_key(df, "key", "value")
    assert_rows_equal(
        actual.filter("was_filled").select("id", "value"), [(1, "B"), (4, "B")]
    )
    assert_rows_equal(
        actual.filter("NOT was_filled").drop("was_filled"),
        [row for row in rows if row[0] not in (1, 4)],
    )
    candidates = joins.find_fill_candidates(df, "key", "value").select(
        "id", "candidate", "sibling_count"
    )
    assert_rows_equal(
        candidates,
        [(row_id, value, 1) for row_id in (1, 4) for value in ("b", "B", None)],
    )


def test_category_codes_follow_code_point_order(spark, any_task_size):
    names = ["b", "B", "a", "", "é", "￮", "😀", "b ", "10", "9", "b"]
    rows = [(name, name[:1] or None, 1.5) for name in names]
    initials = sorted({name[:1] for name in names if name})
    expected = [
        (sorted(set(names)).index(a), initials.index(b) if b else -1, c)
        for a, b, c in rows
    ]
    assert_rows_equal(
        encode_categories(
            spark.createDataFrame(rows, "name string, value string, x double")
        ),
        expected,
    )


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [(1, None), (None, None), (2, "")], "`a.b` int, `views/video` string"
    )
    expected = [("a.b", 1, "int", 3, 1, True), ("views/video", 2, "string", 3, 2, True)]
    assert_rows_equal(profile_columns(df), expected)
    assert_rows_equal(
        find_rows_with_nulls(df, df.columns).select("missing"),
        [(["views/video"],), (df.columns,)],
    )
