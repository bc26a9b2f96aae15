"""Frequency tables and sums per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def group_sum_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum each non-key numeric column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in numeric_columns(df) if name not in keys)
    )


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), name: str = "count"
) -> DataFrame:
    """Count the occurrences of each non-null value of ``column``, overall or per group."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias(name))
    )


def pivot_counts(
    df: DataFrame, by: Sequence[str], column: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot on ``column``, returning one row per group and one count column for each of ``labels``."""
    return df.groupBy(*by).agg(
        *(F.count_if(F.col(column) == label).alias(label) for label in labels)
    )
