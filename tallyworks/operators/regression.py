"""Least-squares linear regression and confidence bands, computed from moments aggregated across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 100


def compute_bivariate_moments(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's means, ``x`` range and centred sums over the ``n`` rows where both values are non-null.

    ``sxx``, ``syy`` and ``sxy`` are exactly zero when a variable they involve is constant. This is detected by
    comparing min and max, because merging partial aggregates can leave a small floating-point error.
    """
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    points = df.select(
        *by,
        *(
            F.when(is_complete, F.col(column).cast("double")).alias(alias)
            for column, alias in ((x, "x"), (y, "y"))
        ),
    )
    x_varies, y_varies = (F.min(column) < F.max(column) for column in "xy")
    n = F.count("x")
    return points.groupBy(*by).agg(
        n.alias("n"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
        F.when(x_varies, F.var_pop("x") * n).otherwise(0.0).alias("sxx"),
        F.when(y_varies, F.var_pop("y") * n).otherwise(0.0).alias("syy"),
        F.when(x_varies & y_varies, F.covar_pop("x", "y") * n)
        .otherwise(0.0)
        .alias("sxy"),
    )


def pearson() -> Column:
    """Return the Pearson correlation from the output columns of ``compute_bivariate_moments``.

    The result is null if either variable is constant, whereas ``corr`` would raise an error.
    """
    r = F.try_divide("sxy", F.sqrt("sxx") * F.sqrt("syy"))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def _with_slope_and_intercept(moments: DataFrame) -> DataFrame:
    slope = F.try_divide("sxy", "sxx")
    return moments.withColumns(
        {"slope": slope, "intercept": F.col("y_mean") - slope * F.col("x_mean")}
    )


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``n``, ``slope``, ``intercept`` and ``r``.

    The coefficients are null if ``x`` is constant.
    """
    return _with_slope_and_intercept(compute_bivariate_moments(df, x, y, by)).select(
        *by, "n", "slope", "intercept", pearson().alias("r")
    )


def grid_value(low: Column, high: Column, points: int) -> Column:
    """Return the value at index ``grid_no`` of ``points`` evenly spaced values from ``low`` to ``high``."""
    return low + (high - low) * F.col("grid_no") / (points - 1)


def with_grid_index(df: DataFrame, points: int) -> DataFrame:
    """Repeat each row with ``grid_no`` from 0 to ``points - 1``."""
    return df.withColumn("grid_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))


def fit_confidence_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    level: float = 0.95,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Evaluate each group's regression line on an even ``x`` grid, with a confidence band for the mean of ``y``.

    The grid spans the group's range of ``x``. The band uses a normal approximation and assumes constant
    residual variance. Groups with fewer than three observations or a constant ``x`` are dropped.
    """
    fits = _with_slope_and_intercept(
        compute_bivariate_moments(df, x, y, by).filter("n >= 3 AND sxx > 0")
    )
    n = F.col("n")
    sxx = F.col("sxx")
    grid_x = grid_value(F.col("x_min"), F.col("x_max"), points)
    residual_variance = F.greatest(
        F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)
    ) / (n - 2)
    standard_error = F.sqrt(
        residual_variance * (1 / n + (grid_x - F.col("x_mean")) ** 2 / sxx)
    )
    margin = round(NormalDist().inv_cdf((1 + level) / 2), 9) * standard_error
    fitted = F.col("intercept") + F.col("slope") * grid_x
    band = {
        "grid_x": grid_x,
        "fitted": fitted,
        "band_low": fitted - margin,
        "band_high": fitted + margin,
    }
    return (
        with_grid_index(fits, points)
        .withColumns(band)
        .select(*by, "grid_no", "n", "slope", "intercept", *band)
    )
