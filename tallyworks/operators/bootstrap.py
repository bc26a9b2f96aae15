"""Bootstrap confidence bands for least-squares lines, with no assumptions about the residual distribution."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.groups import repartition_for_compute
from tallyworks.operators.kernels import resample_block
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.regression import GRID_POINTS, fit_confidence_band
from tallyworks.operators.skew import null_safe_join
from tallyworks.workspace import checkpoint

BLOCK_ROWS = 32_768
_PARTIAL_SUMS_SCHEMA = (
    "resample int, block bigint, x_min double, x_max double, sums array<double>"
)


def compute_bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    level: float = 0.95,
    n_resamples: int = 1000,
    points: int = GRID_POINTS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute a percentile bootstrap band on the ``fit_confidence_band`` grid for each group in ``by``.

    Each resample draws as many points as the group has, with replacement; resamples with constant ``x`` are
    ignored. The result depends only on the data and arguments, not on row order, partitioning or configuration.
    """
    values = df.select(
        *by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    # The ids distribute duplicate points across tasks. Checkpointing keeps them stable across task retries.
    valid_points = checkpoint(
        values.dropna(subset=["x", "y"]).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    grid = checkpoint(
        fit_confidence_band(valid_points, "x", "y", by, points=points).select(
            *by, "grid_no", "grid_x", "fitted"
        )
    )
    # Shift x by its minimum to avoid catastrophic cancellation in the raw sums of squares.
    origins = grid.where("grid_no = 0").select(*by, F.col("grid_x").alias("origin"))
    shifted = null_safe_join(valid_points, origins, by).withColumn(
        "x", F.col("x") - F.col("origin")
    )
    fits = _fit_resamples(shifted, [*by, "origin"], n_resamples, seed, block_rows)
    fits_by_group = fits.groupBy(*by, "origin").agg(
        F.collect_list(F.struct("slope", "intercept")).alias("lines")
    )

    shifted_x = F.col("grid_x") - F.col("origin")
    predictions = F.sort_array(
        F.transform("lines", lambda line: line["intercept"] + line["slope"] * shifted_x)
    )
    tail_rank = F.greatest(
        F.round((F.size("lines") + 1) * (1 - level) / 2), F.lit(1)
    ).cast("int")
    bounds = {
        "band_low": F.element_at("refitted", tail_rank),
        "band_high": F.element_at("refitted", -tail_rank),
    }
    return (
        null_safe_join(grid, fits_by_group, by)
        .withColumn("refitted", predictions)
        .withColumns(bounds)
        .select(*grid.columns, *bounds)
    )


def _fit_resamples(
    points: DataFrame, by: list[str], n_resamples: int, seed: int, block_rows: int
) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` of each resample without materialising its rows.

    The sorted points are split into fixed-size blocks. Each block draws its share of every resample and emits
    five partial sums for it, so the shuffle has ``n_resamples`` rows per block instead of per point.
    """
    numbered = with_row_number(points, ["x", "y", "_id"], by, size_name="n").drop("_id")
    blocks = numbered.withColumn(
        "block", integer_divide(F.col("row_no") - 1, block_rows)
    )

    def compute_partial_sums(block: pd.DataFrame) -> pd.DataFrame:
        return resample_block(block, by, block_rows, n_resamples, seed)

    schema = StructType(
        [*points.select(*by).schema, *StructType.fromDDL(_PARTIAL_SUMS_SCHEMA)]
    )
    partial_sums = (
        repartition_for_compute(blocks, *by, "block")
        .groupBy(*by, "block")
        .applyInPandas(compute_partial_sums, schema)
    )
    # Sum in block order so that floating-point results are reproducible across runs.
    ordered_sums = F.sort_array(F.collect_list(F.struct("block", "sums")))["sums"]
    merged_sums = F.aggregate(
        ordered_sums,
        F.array_repeat(F.lit(0.0), 5),
        lambda acc, sums: F.zip_with(acc, sums, lambda a, b: a + b),
    )
    totals = partial_sums.groupBy(*by, "resample").agg(
        merged_sums.alias("sums"), (F.min("x_min") < F.max("x_max")).alias("ok")
    )
    n, sum_x, sum_y, sum_xx, sum_xy = (F.col("sums")[i] for i in range(5))
    slope = F.try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
    valid_resamples = totals.where(F.col("ok") & slope.isNotNull())
    return valid_resamples.select(
        *by, slope.alias("slope"), ((sum_y - slope * sum_x) / n).alias("intercept")
    )
