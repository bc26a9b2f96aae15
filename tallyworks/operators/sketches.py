"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.distributions import QUARTILES

# 2^15 registers give distinct counts with a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of this size has a rank error of about 0.15% and is exact for up to k rows.
_KLL_K = 2048
# Per-task frequent-items sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def approx_distinct_rollup(
    df: DataFrame, key: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Return the exact row count ``n`` and approximate distinct counts per ``key``, plus a grand total row.

    ``distinct_cols`` maps each output name to the column to count. The grand total has a null key and is
    computed by merging the per-key sketches, so each input row is hashed only once.
    """
    sketches = [
        F.hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(name)
        for name, column in distinct_cols.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    ]
    per_key = df.groupBy(key).agg(F.count("*").alias("n"), *sketches)
    return per_key.rollup(key).agg(F.sum("n").alias("n"), *estimates)


def approx_quartiles(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return approximate quartiles and the exact ``n``, ``low`` and ``high`` of an integer column per group.

    ``q1``, ``median`` and ``q3`` are always actual values from the group, even beyond the 53-bit precision of
    ``percentile_approx``.
    """
    sketch = F.kll_sketch_agg_bigint(column, _KLL_K)
    quartiles = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(p)).alias(name)
        for name, p in QUARTILES.items()
    )
    grouped = df.dropna(subset=[column]).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        *quartiles,
    )


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return the frequent values of ``column`` with their ``estimated_count`` and the exact non-null ``total``.

    Every value whose relative frequency among non-null rows is at least ``support`` is returned, and none below
    ``support / 2``. A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the
    total; the sketch is sized to keep this below ``support / 4``.
    """
    num_counters = math.ceil(20 / support)
    num_candidates = math.ceil(2 / support)
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    items = df.filter(F.col(column).isNotNull()).select(
        F.col(column).alias("item"), merge_group
    )
    partial_sketches = items.groupBy("merge_group").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketch to read.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    candidates = merged.select(
        "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
    )
    return candidates.filter(F.col("count") >= 0.75 * support * F.col("total")).select(
        F.col("item").alias(column), F.col("count").alias("estimated_count"), "total"
    )
