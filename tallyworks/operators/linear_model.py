"""Fixed-effects linear regression with shared slopes and one intercept per group, for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import null_safe_join
from tallyworks.workspace import checkpoint_with_metrics

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupedLinearModel:
    """A fitted model. ``slopes`` is ``None`` if there is no unique least-squares solution."""

    group: str
    slopes: dict[str, float] | None
    intercepts: DataFrame
    """One row per training group: its key, its ``training_rows`` and its ``intercept``."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``; null for unseen groups or if the model has no slopes."""
        with_intercepts = null_safe_join(
            df, self.intercepts.drop("training_rows"), [self.group], "left"
        )
        return with_intercepts.withColumn(
            output_col, F.col("intercept") + weighted_sum(self.slopes)
        ).drop("intercept")


def weighted_sum(weights: dict[str, float] | None) -> Column:
    """Return the weighted sum of the named columns, or null if ``weights`` is ``None``."""
    if weights is None:
        return F.lit(None).cast("double")
    return sum((F.col(name) * weight for name, weight in weights.items()), F.lit(0.0))


def fit_grouped_model(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    group: str,
    ridge_rows: float = 0,
) -> GroupedLinearModel:
    """Regress ``target`` on ``features`` in one pass. These columns must not contain nulls.

    With an intercept per group, the slopes depend only on deviations from the group means. Groups therefore
    stay in a DataFrame instead of being one-hot encoded, and only the within-group scatter matrix, quadratic
    in the feature count, is collected to the driver. ``ridge_rows`` applies ridge regularization equivalent
    to that many extra rows showing no effect; a positive value guarantees a solution.
    """
    variables = [*features, target]
    # Use exactly zero for constant variables, since merging partial sums can introduce floating-point error.
    cross_products = [
        F.expr(
            f"IF(min(`{a}`) < max(`{a}`) AND min(`{b}`) < max(`{b}`), covar_pop(`{a}`, `{b}`) * count(*), 0)"
        )
        for a, b in combinations_with_replacement(variables, 2)
    ]
    group_stats = df.groupBy(group).agg(
        F.count("*").alias("training_rows"),
        F.array(*cross_products).alias("_products"),
        *(F.avg(name).alias(name) for name in variables),
    )
    totals = F.array(
        *(F.sum(F.col("_products")[index]) for index in range(len(cross_products)))
    )
    group_stats, metrics = checkpoint_with_metrics(
        group_stats, totals=totals, rows=F.sum("training_rows")
    )

    scatter = np.zeros((len(variables), len(variables)))
    upper = np.triu_indices(len(variables))
    scatter[upper] = scatter.T[upper] = [total or 0.0 for total in metrics["totals"]]
    solution = _solve_normal_equations(
        scatter[:-1, :-1], scatter[:-1, -1], ridge_rows / (metrics["rows"] or 1)
    )
    slopes = None if solution is None else dict(zip(features, solution.tolist()))
    intercept = (F.col(target) - weighted_sum(slopes)).alias("intercept")
    return GroupedLinearModel(
        group, slopes, group_stats.select(group, "training_rows", intercept)
    )


def _solve_normal_equations(
    xtx: np.ndarray, xty: np.ndarray, penalty: float
) -> np.ndarray | None:
    """Solve the normal equations using standardized features. Return ``None`` if they are collinear."""
    norms = np.sqrt(xtx.diagonal())
    scale = np.where(norms > 0, norms, 1.0)
    correlations = xtx / np.outer(scale, scale) + penalty * np.eye(len(scale))
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, xty / scale) / scale


def root_mean_squared_error(actual: str, predicted: str) -> Column:
    """Build an RMSE aggregate over the rows that have a prediction."""
    return F.sqrt(F.avg((F.col(predicted) - F.col(actual)) ** 2))
