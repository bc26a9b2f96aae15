"""Single-pass profiling of a table's shape, data types and null values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import named


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, data type, row count and null count."""
    names, types = zip(*df.dtypes)
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*(F.count(named(name)) for name in names)).alias("filled"),
    )
    null_count = F.col("row_count") - F.col("filled")
    return counts.select(
        "row_count", F.posexplode("filled").alias("pos", "filled")
    ).select(
        F.get(F.lit(list(names)), "pos").alias("column_name"),
        (F.col("pos") + 1).alias("column_pos"),
        F.get(F.lit(list(types)), "pos").alias("data_type"),
        "row_count",
        null_count.alias("null_count"),
        (null_count > 0).alias("has_null"),
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of ``columns``, listing the null columns' names in ``missing``."""
    null_columns = F.array_compact(
        F.array(*(F.when(named(name).isNull(), name) for name in columns))
    )
    any_null = F.greatest(F.lit(False), *(named(name).isNull() for name in columns))
    return df.filter(any_null).withColumn("missing", null_columns)
