"""Parse dates, timestamps and durations from strings, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.text import full_match

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_FIRST_TIMESTAMP_PATTERN = (
    "[0-9]{2}/[0-9]{2}/(?:[0-9]{2}|" + _YEAR_PATTERN + ") [0-9]{2}:[0-9]{2}"
)
_UTC_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z"
)
_DURATION_PATTERN = "P(?=.*[0-9])(?:[0-9]{1,9}W)?(?:[0-9]{1,9}D)?(?:T(?:[0-9]{1,9}H)?(?:[0-9]{1,9}M)?(?:[0-9]{1,9}S)?)?"
# Seconds in each unit of an ISO 8601 duration.
_UNIT_SECONDS = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}


def parse_month_first_time(text: ColumnOrName) -> Column:
    """Parse ``MM/dd/yy HH:mm`` (year 20yy) or ``MM/dd/yyyy HH:mm`` as a ``timestamp_ntz``; null if invalid."""

    def extract_int(position: int, length: int = 2) -> Column:
        return F.substring(text, position, length).try_cast("int")

    year = F.when(
        F.octet_length(text) == len("MM/dd/yy HH:mm"), 2000 + extract_int(7)
    ).otherwise(extract_int(7, 4))
    timestamp = F.try_make_timestamp_ntz(
        year, extract_int(1), extract_int(4), extract_int(-5), extract_int(-2), F.lit(0)
    )
    return F.when(full_match(text, _MONTH_FIRST_TIMESTAMP_PATTERN), timestamp)


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format with optional fractional seconds; null if invalid."""
    return F.when(
        full_match(text, _UTC_TIMESTAMP_PATTERN), as_column(text).try_cast("timestamp")
    )


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's day of the week in UTC, where Monday is 0."""
    return F.weekday(
        F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))
    )


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of a timestamp's day of the week in UTC."""
    return F.get(F.lit(list(WEEKDAYS)), utc_weekday(timestamp))


def duration_seconds(text: ColumnOrName) -> Column:
    """Convert an ISO 8601 duration (``P[nW][nD][T[nH][nM][nS]]``) to seconds, e.g. ``PT1H2M3S`` to 3723."""
    total_seconds = sum(
        F.concat(F.lit("0"), F.regexp_extract(text, f"([0-9]+){unit}", 1)).try_cast(
            "bigint"
        )
        * seconds
        for unit, seconds in _UNIT_SECONDS.items()
    )
    return F.when(full_match(text, _DURATION_PATTERN), total_seconds)


def extract_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive digits as an integer."""
    return F.regexp_substr(text, F.lit("[0-9]{4}")).cast("int")
