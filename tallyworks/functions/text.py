"""Matching, splitting and tokenising text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}+"
_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace and placeholders such as ``NA`` are left unchanged."""
    return F.nullif(text, F.lit(""))


def split_at_first(text: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Return the text before and after the first separator, or the full text and null if there is none."""
    parts = F.split(text, re.escape(separator), 2)
    return F.get(parts, 0), F.get(parts, 1)


def piece(text: ColumnOrName, separator: str, position: int) -> Column:
    """Return one untrimmed field of a delimited string (1 is the first, -1 the last), or null if out of range."""
    return F.try_element_at(F.split(text, re.escape(separator)), F.lit(position))


def whitespace_pieces(text: ColumnOrName) -> Column:
    """Split text into non-empty tokens on Unicode whitespace, including non-breaking spaces."""
    return F.regexp_extract_all(text, F.lit(_NON_WHITESPACE_PATTERN), 0)


def lower_words(text: ColumnOrName) -> Column:
    """Extract lowercase tokens made of letters, numbers, underscores and non-leading apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def without_possessive(word: ColumnOrName) -> Column:
    """Strip one trailing ``'s`` from a word."""
    word = as_column(word)
    return F.when(word.endswith("'s"), F.left(word, F.length(word) - 2)).otherwise(word)


def without_plural(word: ColumnOrName) -> Column:
    """Strip a trailing ``s`` unless the word ends in ``ss``."""
    word = as_column(word)
    return F.when(
        word.endswith("s") & ~word.endswith("ss"), F.left(word, F.length(word) - 1)
    ).otherwise(word)
