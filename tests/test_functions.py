"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import addresses, columns, numbers, text, times
from tests.support import collect_rows


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, dtype="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {dtype}"
        ).coalesce(1)
        assert (
            collect_rows(input_df.select("value", column_fn("value").alias("result")))
            == cases
        )

    return assert_cases


def test_signed_count(check):
    valid = {
        " 12 ": 12,
        "+7": 7,
        "-3": -3,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [None, "", "n/a", "1.0", "1e3", "\t5", "5\n", "- 5", "٣", str(2**63)]
    )
    check(numbers.signed_count, valid | invalid)


def test_whole_count(check):
    invalid = dict.fromkeys(
        [None, "", "Null", "12.", "12.5", "-1", " 4", "4\n", "1" * 19]
    )
    check(
        numbers.whole_count,
        {"12": 12, "12.00": 12, "9" * 18 + ".0": 10**18 - 1} | invalid,
    )


def test_truncated_rounds_toward_zero_and_is_null_on_overflow(check):
    check(
        numbers.truncated,
        {1.9: 1, -1.9: -1, -(2.0**63): -(2**63), 2.0**63: None, 1e30: None},
        "double",
    )


def test_ratios_are_null_for_zero_divisors(check):
    check(
        lambda value: numbers.percent(F.lit(3), value),
        {2: 150.0, 0: None, None: None},
        "int",
    )
    check(
        lambda value: numbers.per_thousand(F.lit(10**18), value),
        {10**18: 1000.0, 0: None},
        "bigint",
    )
    check(
        lambda value: numbers.safe_divide(F.lit(12), value, value),
        {2: 3.0, 0: None},
        "int",
    )


def test_chained_safe_divide_computes_views_per_subscriber_per_video(check):
    cases = [
        ([925_160_219, 6_960_000, 29], pytest.approx(4.5836, abs=5e-5)),
        ([581_082_142, 4_020_000, 61], pytest.approx(2.3696, abs=5e-5)),
    ]
    check(
        lambda counts: numbers.safe_divide(*(F.get(counts, i) for i in range(3))),
        cases,
        "array<bigint>",
    )


def test_format_scaled_number_rounds_half_to_even(check):
    cases = {
        500: "0K",
        1500: "2K",
        2500: "2K",
        2501: "3K",
        1_250_000: "1,250K",
        None: None,
    }
    check(lambda value: numbers.format_scaled_number(value, "K"), cases, "bigint")
    check(
        lambda value: numbers.format_scaled_number(value, "M"),
        {10**17 + 500_001: "100,000,000,001M"},
        "bigint",
    )


def test_parse_month_first_time(check):
    valid = {
        "03/10/19 02:30": datetime(2019, 3, 10, 2, 30),
        "12/31/1999 23:59": datetime(1999, 12, 31, 23, 59),
        "02/29/96 00:00": datetime(2096, 2, 29),
    }
    invalid = [
        "02/29/19 10:00",
        "1/2/19 10:00",
        "01/02/19 24:00",
        "01/02/0000 10:00",
        "01/02/19 10:00 ",
        "",
        None,
    ]
    check(times.parse_month_first_time, valid | dict.fromkeys(invalid))


def test_parse_instant_and_utc_weekday_name(check):
    invalid = [
        "2021-02-30T10:00:00Z",
        "2021-03-04T10:00:00",
        "2021-03-04T10:00:00+01:00",
        "2021-03-04T24:00:00Z",
    ]
    cases = {
        "2021-03-14T02:30:07.1234567891Z": datetime(2021, 3, 14, 2, 30, 7, 123456)
    } | dict.fromkeys(invalid)
    check(times.parse_instant, cases)
    weekday_cases = {
        "2021-03-15T00:00:00Z": "Monday",
        "1969-12-31T23:59:59.5Z": "Wednesday",
        "never": None,
    }
    check(lambda value: times.weekday_name(times.parse_instant(value)), weekday_cases)


def test_duration_seconds(check):
    valid = {
        "PT1H2M3S": 3723,
        "PT45S": 45,
        "P1DT1S": 86401,
        "P0D": 0,
        "P1DT": 86400,
        "P999999999W": 604799999395200,
    }
    invalid = dict.fromkeys(
        ["P", "PT", "P1M", "PT1S2M", "PT1.5S", "P" + "9" * 18 + "W"]
    )
    check(times.duration_seconds, valid | invalid)


def test_extract_year(check):
    check(
        times.extract_year,
        {"June 13, 1998 (Nowhere)": 1998, "123456": 1234, "soon": None, "٢٠٢٠": None},
    )


def test_address_splitting_preserves_whitespace(check):
    split_cases = {
        "a, b, c": ["a", " b, c"],
        "abc": ["abc", None],
        "a,": ["a", ""],
        "": ["", None],
    }
    check(lambda value: F.array(*text.split_at_first(value, ",")), split_cases)
    address_cases = {
        "1 Elm St., Town, TN": ["1 Elm St.", " Town", " TN"],
        "Town, TN": [None, "Town", " TN"],
    }
    check(lambda value: F.array(*addresses.split_address(value)), address_cases)
    check(
        addresses.city_state,
        {"9 Oak St, Town, OR 97035": " Town (OR)", "a, b,  c": " b ()", "a, b,c": None},
    )


def test_word_tokenization_and_suffix_stripping(check):
    spaced = " a\N{NO-BREAK SPACE}b\N{EM SPACE}\nc "
    joined = "c\N{ZERO WIDTH SPACE}d"
    check(
        text.whitespace_pieces,
        {spaced: ["a", "b", "c"], joined: [joined], " ": [], None: None},
    )
    check(
        text.lower_words,
        {
            "'Well-known' O'Clock_2 ΟΔΟΣ😀½": [
                "well",
                "known'",
                "o'clock_2",
                "οδος",
                "½",
            ]
        },
    )
    check(
        text.without_possessive, {"cat's": "cat", "cat's's": "cat's", "cats'": "cats'"}
    )
    check(text.without_plural, {"maps": "map", "glass": "glass", "map": "map"})


def test_recode_replaces_each_value_once(check):
    check(
        lambda value: columns.recode(value, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "A": "A", None: None},
    )


def test_array_length_treats_null_as_empty(check):
    check(columns.array_length, [(None, 0), ([], 0), (["a", "a"], 2)], "array<string>")
