"""Exact box plot and violin plot statistics for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import repartition_for_compute
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.regression import GRID_POINTS, grid_value, with_grid_index
from tallyworks.operators.skew import GROUP_SIZE_COLUMN, group_size_agg, skew_aware_join
from tallyworks.session import get_rows_per_task
from tallyworks.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
_NEGLIGIBLE_DENSITY = 1e-30


def _quantile(value_col: str, probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over rows numbered in ``value_col`` order."""
    position = (F.col("n") - 1) * probability + 1
    lower, upper = (
        F.max(
            F.when(
                F.col("row_no") == round_fn(position), F.col(value_col).cast("double")
            )
        )
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def summarize_distribution(
    df: DataFrame, value_col: str, by: Sequence[str], row_id: str
) -> DataFrame:
    """Compute box plot statistics for each group.

    Returns ``n``, ``q1``, ``median``, ``q3``, ``whisker_low``, ``whisker_high`` and ``outlier_count``. The
    whiskers are the most extreme values within 1.5 interquartile ranges of the box. Quartiles come from a
    distributed sort that uses ``row_id`` to spread equal values across partitions; Spark's exact
    ``percentile`` would hold all of a group's values in one task.
    """
    values = df.select(*by, value_col, row_id).dropna(subset=[value_col])
    ranked = with_row_number(values, [value_col, row_id], by, size_name="n")
    quartiles = ranked.groupBy(*by, "n").agg(
        *(
            _quantile(value_col, probability).alias(name)
            for name, probability in QUARTILES.items()
        )
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        skew_aware_join(
            ranked.select(*by, value_col),
            quartiles.withColumn(GROUP_SIZE_COLUMN, F.col("n")),
            by,
        )
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outlier_count"),
        )
    )


def estimate_density(
    df: DataFrame, value_col: str, by: Sequence[str], points: int = GRID_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group at ``points`` evenly spaced grid points.

    Returns ``grid_no``, ``grid_value`` and ``density``. The bandwidth follows Scott's rule and the grid
    extends two bandwidths beyond the data. Groups with a single distinct value produce no rows.

    Each task emits one partial sum per grid point for every group it processes. To keep the shuffle close
    to the size of the result, each group is first repartitioned into as few tasks as can hold its rows.
    """
    values = checkpoint(df.select(*by, value_col).dropna(subset=[value_col]))
    group_stats = values.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        (F.stddev_samp(value_col) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        group_size_agg(),
    )
    bandwidth = F.col("bandwidth")
    grid_point = grid_value(
        F.col("low") - 2 * bandwidth, F.col("high") + 2 * bandwidth, points
    )
    distance = (grid_point - F.col(value_col)) / bandwidth
    density = F.sum(
        F.exp(-0.5 * distance * distance)
        / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    )
    non_constant = skew_aware_join(values, group_stats, by).filter(
        "low < high AND bandwidth > 0"
    )
    salt = F.pmod(
        F.hash(F.spark_partition_id(), value_col),
        F.ceil(F.col("n") / get_rows_per_task(df.sparkSession)),
    )
    return (
        with_grid_index(
            repartition_for_compute(
                non_constant.withColumn("_portion", salt), *by, "_portion"
            ),
            points,
        )
        .groupBy(*by, "grid_no")
        .agg(
            F.max(grid_point).alias("grid_value"),
            F.when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )
