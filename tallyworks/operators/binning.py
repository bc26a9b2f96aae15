"""Binned counts for histograms and scatter plots, with bin edges shared across groups.

Bin edges depend on the global minimum and maximum. The required columns are checkpointed while those bounds
are computed, so the upstream plan runs only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.joins import union_all
from tallyworks.workspace import checkpoint_with_metrics

SCATTER_BINS = 50


def compute_histogram(
    df: DataFrame, value_col: str, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Bin the integers in ``value_col`` and return the count ``n`` per group, ``bin_start`` and ``bin_end``.

    Bins have size ``width`` and start at the global minimum. Only the last bin includes its upper edge.
    """
    values = df.select(*by, F.col(value_col).cast("bigint")).dropna(subset=[value_col])
    values, bounds = checkpoint_with_metrics(
        values, low=F.min(value_col), high=F.max(value_col)
    )
    low = bounds["low"] or 0
    high = bounds["high"] or 0
    last_bin = max(high - low - 1, 0) // width
    bin_start = (
        low
        + F.least(integer_divide(F.col(value_col) - low, width), F.lit(last_bin))
        * width
    )
    return values.groupBy(
        *by, bin_start.alias("bin_start"), (bin_start + width).alias("bin_end")
    ).agg(F.count("*").alias("n"))


def _bin_index(
    value_col: str, low: float | None, high: float | None, bins: int
) -> Column:
    """Return the value's index among ``bins`` equal-width bins. The result is exact for integers of any size."""
    if low == high:
        return F.lit(0)
    if isinstance(low, int):
        exact_type = "bigint" if bins * (high - low) < 2**63 else "decimal(24,0)"
        index = integer_divide(
            (F.col(value_col).cast(exact_type) - low) * bins,
            F.lit(str(high - low)).cast(exact_type),
        )
    else:
        index = F.floor(bins * (F.col(value_col) - low) / (high - low))
    return F.least(index, F.lit(bins - 1)).cast("int")


def summarize_scatter(
    df: DataFrame,
    x_cols: Sequence[str],
    y: str,
    by: Sequence[str] = (),
    bins: int = SCATTER_BINS,
) -> DataFrame:
    """Summarise the scatter plot of ``y`` against each of ``x_cols`` on a ``bins`` by ``bins`` grid.

    Returns ``n`` and ``y_mean`` per ``x_name``, group, ``x_bin`` and ``y_bin``. Each plot uses the rows where both
    values are non-null, and its axes span their minimum to maximum. A constant axis maps every row to bin 0.
    """
    is_not_null = {x: F.col(x).isNotNull() for x in x_cols}
    range_aggs = {
        x: F.struct(
            *(
                agg_fn(F.when(is_not_null[x], F.col(axis)))
                for axis in (x, y)
                for agg_fn in (F.min, F.max)
            )
        )
        for x in x_cols
    }
    points, ranges = checkpoint_with_metrics(
        df.select(*by, *x_cols, y).filter(F.col(y).isNotNull()), **range_aggs
    )

    def assign_bins(x: str) -> DataFrame:
        x_low, x_high, y_low, y_high = ranges[x]
        bin_cols = {
            "x_bin": _bin_index(x, x_low, x_high, bins),
            "y_bin": _bin_index(y, y_low, y_high, bins),
        }
        return points.filter(is_not_null[x]).withColumns(
            {"x_name": F.lit(x), **bin_cols}
        )

    grouped = union_all(map(assign_bins, x_cols)).groupBy(
        "x_name", *by, "x_bin", "y_bin"
    )
    return grouped.agg(F.count("*").alias("n"), F.avg(y).alias("y_mean"))
