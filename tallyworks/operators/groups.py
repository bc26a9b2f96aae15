"""Separate groups small enough to collect into an array from those that must stay distributed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ordering import top_k_per_group
from tallyworks.operators.skew import semi_join
from tallyworks.session import get_rows_per_task, get_shuffle_partitions
from tallyworks.workspace import checkpoint, checkpoint_with_metrics


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin if none are given, before a compute-intensive stage.

    Adaptive query execution would coalesce these partitions based on byte size; an explicit count prevents that.
    """
    spark = df.sparkSession
    return df.repartition(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism), *keys
    )


class GroupsBySize(NamedTuple):
    """A table's groups, split into small and large by a row count threshold."""

    packed: DataFrame
    """One row per small group: its keys and ``rows``, a sorted array of structs of the remaining columns."""

    spread: DataFrame | None
    """All rows of the large groups, unchanged, or ``None`` if there are no large groups."""


def split_by_size(
    df: DataFrame, by: Sequence[str], order: str, max_rows: int, min_rows: int = 1
) -> GroupsBySize:
    """Collect each group of ``min_rows`` to ``max_rows`` rows into an array and return larger groups unchanged.

    A single shuffle identifies and collects the small groups. Each task sends at most ``max_rows + 1`` rows per
    group, which is enough to detect a large one. Fetching the large groups reruns no shuffle upstream of ``df``.
    """
    df = checkpoint(df, eager=False)
    max_rows = max(min(max_rows, get_rows_per_task(df.sparkSession)), min_rows)
    row = F.struct(
        order, *(name for name in df.columns if name != order and name not in by)
    )
    first_rows = top_k_per_group(df, by, [order], max_rows + 1, name="_place")
    with_counts = first_rows.withColumn(
        "_rows", F.count("*").over(Window.partitionBy(*by))
    )
    packed = (
        with_counts.filter(F.col("_rows") >= min_rows)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    is_large = F.size("rows") > max_rows
    groups, metrics = checkpoint_with_metrics(packed, large=F.count_if(is_large))
    if not metrics["large"]:
        return GroupsBySize(groups, None)
    return GroupsBySize(
        groups.filter(~is_large), semi_join(df, groups.filter(is_large).select(*by))
    )
