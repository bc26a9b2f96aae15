"""General-purpose column expression helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once. Use the result as a top-level column.

    Spark inlines a regular column's expression into every filter and lambda that references it. Generator
    output is never inlined, so ``expr`` is wrapped in a single-row generator.
    """
    return F.explode(F.array(expr))


def recode(column: ColumnOrName, replacements: Mapping[object, object]) -> Column:
    """Map values using ``replacements``, leaving unmapped values unchanged."""
    column = as_column(column)
    recoded = column
    for old, new in replacements.items():
        recoded = F.when(column == old, new).otherwise(recoded)
    return recoded


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build a string array literal, sent to Spark as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(list(strings))), "array<string>")


def array_length(values: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))
