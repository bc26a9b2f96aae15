"""Find and remove duplicate rows, with an explicit rule for which row is retained."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.operators.ordering import top_k_per_group, with_row_number
from tallyworks.operators.skew import GROUP_SIZE_COLUMN, skew_aware_join


def first_copies(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Return the distinct values of ``columns`` with their lowest ``row_id`` and row count (``copies``).

    Nulls are treated as equal.
    """
    # A struct key bypasses Spark's small first-level hash map, which high-cardinality keys would only overflow.
    groups = df.groupBy(F.struct(*columns).alias("_key"))
    return groups.agg(F.min(row_id).alias(row_id), F.count("*").alias("copies")).select(
        "_key.*", row_id, "copies"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Each task shuffles only one row per key."""
    return top_k_per_group(df, keys, order, 1, name="_place").drop("_place")


def with_kept_id(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add ``kept_id``, the lowest ``row_id`` among rows with the same ``keys``, treating nulls as equal.

    Only duplicate keys are joined back, so a table with few duplicates is not shuffled a second time.
    """
    duplicate_keys = (
        first_copies(df, keys, row_id)
        .filter("copies > 1")
        .toDF(*keys, "kept_id", GROUP_SIZE_COLUMN)
    )
    return skew_aware_join(df, duplicate_keys, keys, "left", salt_by=row_id).withColumn(
        "kept_id", F.coalesce("kept_id", row_id)
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the rows that ``keep_first`` would drop when ordering by ``row_id``.

    Adds ``kept_id``, the ID of the retained row, and ``row_num``, the row number within the key, starting at 2.
    """
    duplicates = with_kept_id(df, keys, row_id).filter(
        F.col(row_id) != F.col("kept_id")
    )
    numbered = with_row_number(duplicates, [row_id], by=["kept_id"], name="row_num")
    return numbered.withColumn("row_num", F.col("row_num") + 1)
