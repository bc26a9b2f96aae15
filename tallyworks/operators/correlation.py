"""Pearson correlations between the columns of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.regression import compute_bivariate_moments, pearson
from tallyworks.operators.tabulation import numeric_columns


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``r`` and ``pair_count`` for every ordered pair of columns ``(col_a, col_b)``.

    Defaults to all numeric columns. Each pair uses the rows where both columns are non-null; ``r`` is null
    if either is constant over those rows. The input is scanned once. Grouping by pair, rather than listing
    hundreds of aggregates, keeps the loop in generated code, and each task shuffles one row per pair.
    """
    columns = numeric_columns(df) if columns is None else columns
    num_columns = len(columns)
    upper_triangle = ", ".join(
        str(a * num_columns + b)
        for a in range(num_columns)
        for b in range(a, num_columns)
    )
    a = F.expr(f"int(pair div {num_columns})")
    b = F.col("pair") % num_columns

    rows = df.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("cells")
    )
    # Append a null row so every pair appears even for empty input. It does not affect the statistics.
    padded = rows.union(df.sparkSession.range(1, numPartitions=1).select(F.lit(None)))
    pairs = padded.withColumn("pair", F.explode(F.expr(f"array({upper_triangle})")))
    moments = compute_bivariate_moments(
        pairs.withColumns({"x": F.get("cells", a), "y": F.get("cells", b)}),
        "x",
        "y",
        ["pair"],
    )

    names = F.lit(list(columns))
    symmetric_pairs = [
        F.struct(names[i].alias("col_a"), names[j].alias("col_b"))
        for i, j in ((a, b), (b, a))
    ]
    r = F.when(a == b, F.signum(pearson())).otherwise(pearson())
    return moments.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))),
        r.alias("r"),
        F.col("n").alias("pair_count"),
    )


def rank_correlations(matrix: DataFrame, threshold: float | None = None) -> DataFrame:
    """Rank the unique off-diagonal pairs of a ``correlation_matrix``, adding ``abs_r`` and ``rank_no``.

    Pairs are ranked by descending ``abs_r`` rounded to nine decimals, with ties broken by column name, so the
    order doesn't depend on floating-point noise. If ``threshold`` is set, ``abs_r`` must exceed it.
    """
    pairs = matrix.filter("col_a < col_b").withColumn("abs_r", F.abs("r"))
    if threshold is not None:
        pairs = pairs.filter(F.col("abs_r") > threshold)
    # An unpartitioned window is safe here: it has one row per column pair, regardless of the input row count.
    rank_window = Window.orderBy(
        F.round("abs_r", 9).desc_nulls_last(), "col_a", "col_b"
    )
    return pairs.withColumn("rank_no", F.row_number().over(rank_window).cast("bigint"))
