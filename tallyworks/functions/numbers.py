"""Numeric string parsing, safe division and compact number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.text import full_match

# Base-10 exponent for each unit suffix.
_UNIT_EXPONENTS = {"K": 3, "M": 6, "B": 9}


def signed_count(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint, ignoring surrounding spaces. Returns null on overflow."""
    return F.when(
        full_match(text, " *[+-]?[0-9]+ *"), as_column(text).try_cast("bigint")
    )


def whole_count(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits as a bigint, allowing a zero fraction such as ``12.0``."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,18}(?=(?:\.0+)?\z)")).cast("bigint")


def truncated(amount: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint. Returns null on overflow."""
    amount = as_column(amount)
    return F.when(
        (amount >= -(2.0**63)) & (amount < 2.0**63), amount.try_cast("bigint")
    )


def decimal_sum(column: ColumnOrName) -> Column:
    """Sum integers as a decimal so that partial sums can exceed 64 bits."""
    return F.sum(as_column(column).cast("decimal(38,0)"))


def bigint_sum(column: ColumnOrName) -> Column:
    """Sum integers to a bigint. Only the final total must fit in 64 bits, regardless of row order."""
    return decimal_sum(column).cast("bigint")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Unlike ``/``, this does not lose precision by casting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def safe_divide(numerator: ColumnOrName, *denominators: ColumnOrName) -> Column:
    """Divide by each denominator in turn, as doubles. Returns null if any denominator is zero."""
    quotient = as_column(numerator).cast("double")
    for denominator in denominators:
        quotient = F.try_divide(quotient, as_column(denominator).cast("double"))
    return quotient


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, not capped at 100."""
    return safe_divide(numerator, denominator) * 100


def per_thousand(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the rate of ``numerator`` per 1,000 of ``denominator``."""
    return safe_divide(as_column(numerator) * 1000.0, denominator)


def format_scaled_number(column: ColumnOrName, unit: str) -> Column:
    """Format an integer in thousands (``K``), millions (``M``) or billions (``B``), such as ``1,250K``.

    Uses half-even rounding.
    """
    exponent = _UNIT_EXPONENTS[unit]
    return F.concat(
        F.format_number(integer_divide(F.bround(column, -exponent), 10**exponent), 0),
        F.lit(unit),
    )
