"""Unions, upserts, date filters and null filling by key, without row-level self-joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    skew_aware_join,
    tiled_join,
    anti_join,
)
from tallyworks.workspace import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with matching keys and inserting new ones."""
    return anti_join(target, updates.select(*keys)).unionByName(updates)


def get_latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Return the rows with the latest date in the whole table, rather than the latest per entity."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def filter_to_latest_date(
    df: DataFrame, date_col: str, start: Column, reference_df: DataFrame
) -> DataFrame:
    """Return the rows dated from ``start`` through the latest date in ``reference_df``, inclusive."""
    return df.filter(
        (F.col(date_col) >= start)
        & (F.col(date_col) <= reference_df.agg(F.max(date_col)).scalar())
    )


def fill_nulls_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill each null in ``column`` with the minimum value among rows with the same non-null ``key``.

    Adds ``was_filled``. Rows are aggregated to one fill value per key to avoid a many-to-many self-join,
    and only rows with a null value are joined.
    """
    has_value = F.col(column).isNotNull()
    fill_value = F.when(F.col(key).isNotNull(), F.min(column)).alias("_donor")
    fill_values = (
        df.groupBy(key)
        .agg(fill_value, F.count_if(~has_value).alias(GROUP_SIZE_COLUMN))
        .filter(F.col(GROUP_SIZE_COLUMN) > 0)
    )
    null_rows = skew_aware_join(df.filter(~has_value), fill_values, [key])
    filled = null_rows.withColumns(
        {column: F.col("_donor"), "was_filled": F.col("_donor").isNotNull()}
    )
    return (
        df.filter(has_value)
        .withColumn("was_filled", F.lit(False))
        .unionByName(filled.drop("_donor"))
    )


def find_fill_candidates(df: DataFrame, key: str, column: str) -> DataFrame:
    """Join each row with a null in ``column`` to the distinct values of other rows with the same ``key``.

    Adds ``candidate``, which may also be null, and ``sibling_count``. Rows are counted per value before
    the join, and keys with many nulls and many distinct values are split across tasks.
    """
    keyed = df.filter(F.col(key).isNotNull())
    value_counts = checkpoint(
        keyed.groupBy(key, F.col(column).alias("candidate")).count()
    )
    null_count = F.sum(F.when(F.col("candidate").isNull(), F.col("count")))
    sizes = value_counts.groupBy(key).agg(
        null_count.alias("left_rows"), F.count("*").alias("right_rows")
    )
    # Exclude the row being filled from the null candidate's count.
    sibling_count = F.col("count") - F.col("candidate").isNull().cast("int")
    candidates = value_counts.select(
        key, "candidate", sibling_count.alias("sibling_count")
    ).filter("sibling_count > 0")
    null_rows = keyed.filter(F.col(column).isNull()).withColumn(
        "_id", F.xxhash64(*df.columns)
    )
    return tiled_join(null_rows, candidates, sizes, "_id", "candidate").drop("_id")
