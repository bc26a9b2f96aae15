"""Ordinal encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    skew_aware_join,
    size_stats_agg,
)
from tallyworks.workspace import checkpoint_with_metrics

MISSING_CODE = -1


def encode_categories(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each value with its 0-based index among its column's sorted distinct values.

    Defaults to all string columns. Nulls are encoded as ``MISSING_CODE``. The lookup tables for all columns
    are built in one distributed sort and measured in one pass, so each can use a join strategy suited to its size.
    """
    columns = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if columns is None
        else columns
    )
    if not columns:
        return df
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("column_no", "value"))
    categories = unpivoted.groupBy("column_no", "value").agg(group_size_agg())
    numbered = with_row_number(
        categories, [F.asc_nulls_last("value")], by=["column_no"]
    )
    code = F.when(F.col("value").isNull(), MISSING_CODE).otherwise(F.col("row_no") - 1)
    mappings = numbered.withColumn("_code", code).drop("row_no")
    column_filters = [F.col("column_no") == index for index in range(len(columns))]
    mappings, metrics = checkpoint_with_metrics(
        mappings,
        sizes=F.array(
            *(size_stats_agg(mappings, predicate) for predicate in column_filters)
        ),
    )
    encoded = df.withColumn("_origin", F.spark_partition_id())
    for name, predicate, size in zip(columns, column_filters, metrics["sizes"]):
        lookup = mappings.filter(predicate).select(
            F.col("value").alias(name), "_code", GROUP_SIZE_COLUMN
        )
        joined = skew_aware_join(encoded, lookup, [name], size=size, salt_by="_origin")
        encoded = joined.drop(name).withColumnRenamed("_code", name)
    return encoded.select(*df.columns)
