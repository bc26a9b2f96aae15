"""Tests for correlations, regressions, distributions and sketches, using NumPy and pandas as references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import binning, distributions, sketches
from tallyworks.operators.bootstrap import compute_bootstrap_band
from tallyworks.operators.correlation import correlation_matrix
from tallyworks.operators.kernels import sample_block_draw_counts
from tallyworks.operators.linear_model import fit_grouped_model
from tallyworks.operators.regression import fit_confidence_band, linear_fit
from tallyworks.session import ROWS_PER_TASK_SETTING
from tests.support import assert_rows_equal, collect_rows, settings


def test_correlation_uses_pairwise_complete_rows(spark):
    columns = {
        "x": [1, 2, 3, 9],
        "y": [1, 5, 4, None],
        "flat_with_y": [7, 7, 7, 8],
        "lone": [None, None, 2, None],
    }
    rows = list(zip(*columns.values()))
    df = spark.createDataFrame(
        rows, "x int, y int, flat_with_y int, lone int"
    ).withColumn("text", F.lit("a"))
    pandas_df = pd.DataFrame(columns, dtype=float)
    expected = [
        (a, b, None if math.isnan(r) else r, len(pandas_df[[a, b]].dropna()))
        for (a, b), r in pandas_df.corr().unstack().items()
    ]
    assert_rows_equal(correlation_matrix(df), expected)


def test_linear_fit_detects_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.col("id").alias("varies"), F.lit(0.1).alias("constant")
    )
    assert_rows_equal(linear_fit(df, "constant", "varies"), [(1000, None, None, None)])
    assert_rows_equal(linear_fit(df, "varies", "constant"), [(1000, 0.0, 0.1, None)])


def test_linear_fit_is_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 100, numPartitions=3).select(
        (F.col("id") + 1e9).alias("x"), (3 * F.col("id")).alias("y")
    )
    assert_rows_equal(linear_fit(df, "x", "y"), [(100, 3.0, -3e9, 1.0)])


def test_confidence_band_requires_three_points_and_non_constant_x(spark):
    rows = [
        ("two", 1, 1),
        ("two", 2, 2),
        *(("flat", 1, y) for y in range(3)),
        *(("line", x, 2 * x) for x in range(3)),
    ]
    band_df = fit_confidence_band(
        spark.createDataFrame(rows, "g string, x int, y int"), "x", "y", ["g"], points=2
    )
    assert_rows_equal(
        band_df.select("g", "grid_x", "band_low", "band_high"),
        [("line", 0.0, 0.0, 0.0), ("line", 2.0, 4.0, 4.0)],
    )


def test_box_plots_match_numpy(spark, any_task_size):
    groups = {
        "four": [1, 2, 4, 10],
        "one": [5],
        None: [3] * 40 + [-50, 4, 90],
        "wide": [n**3 for n in range(-9, 60)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("four", None),
        ("void", None),
    ]
    df = spark.createDataFrame(
        [(*row, i) for i, row in enumerate(rows)], "g string, v bigint, id int"
    )

    def compute_box_stats(name, values):
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        return (
            name,
            len(values),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            len(values) - len(inliers),
        )

    assert_rows_equal(
        distributions.summarize_distribution(df, "v", ["g"], "id"),
        [compute_box_stats(*group) for group in groups.items()],
    )


def test_density_matches_gaussian_kde(spark, any_task_size):
    values = np.array([1.0, 2.0, 2.0, 10.0] * 9)
    df = spark.createDataFrame(
        [(None, v) for v in values.tolist()] + [("flat", 4.0)] * 2, "g string, v double"
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(1 - 2 * bandwidth, 10 + 2 * bandwidth, 7)
    density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * math.sqrt(2 * math.pi))
    expected = [
        (None, i, *point)
        for i, point in enumerate(zip(grid.tolist(), density.tolist()))
    ]
    assert_rows_equal(
        distributions.estimate_density(df, "v", ["g"], points=7), expected
    )


def test_only_last_histogram_bin_includes_upper_bound(spark):
    df = spark.createDataFrame([(5,), (14,), (15,), (25,), (None,)], "v int")
    assert_rows_equal(binning.compute_histogram(df, "v", 10), [(5, 15, 2), (15, 25, 2)])
    assert_rows_equal(
        binning.compute_histogram(df.where("v = 5"), "v", 10), [(5, 15, 1)]
    )


def test_scatter_bins_are_exact_for_64_bit_integers(spark):
    low, high = -(2**63), 2**63 - 1
    bin_edge = low + -(-7 * (high - low) // 50)
    df = spark.createDataFrame(
        [(x, 3) for x in (low, bin_edge - 1, bin_edge, high, None)], "x bigint, y int"
    )
    bins_df = binning.summarize_scatter(df, ["x"], "y").select("x_bin", "y_bin", "n")
    assert_rows_equal(bins_df, [(0, 0, 1), (6, 0, 1), (7, 0, 1), (49, 0, 1)])


class TestGroupedModel:
    @pytest.fixture
    def frame(self):
        rng = np.random.default_rng(0)
        frame = pd.DataFrame(
            {"g": rng.choice(list("abc"), 60), "big": rng.normal(1e9, 1e7, 60)}
        )
        return frame.assign(
            small=rng.normal(size=60), y=rng.normal(size=60) + frame.big / 1e7
        )

    def test_matches_least_squares_on_indicator_columns(self, spark, frame):
        design_matrix = np.column_stack(
            [(frame.big - 1e9) / 1e7, frame.small, pd.get_dummies(frame.g)]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, frame.y)[0]
        df = spark.createDataFrame(frame)
        model = fit_grouped_model(df, ["big", "small"], "y", "g")
        assert_rows_equal(
            model.predict(df, "fitted").select("small", "fitted"),
            zip(frame.small, fitted.tolist()),
        )
        assert (
            model.predict(df.withColumn("g", F.lit("new")), "fitted")
            .where("fitted IS NOT NULL")
            .isEmpty()
        )

    @pytest.mark.parametrize("dependent", ["3 * small + big / 7e6", "ascii(g) / 10"])
    def test_collinear_features_require_regularization(self, spark, frame, dependent):
        df = spark.createDataFrame(frame).withColumn("extra", F.expr(dependent))
        assert fit_grouped_model(df, ["big", "small", "extra"], "y", "g").slopes is None
        assert (
            fit_grouped_model(
                df, ["big", "small", "extra"], "y", "g", ridge_rows=1
            ).slopes
            is not None
        )


class TestBootstrap:
    def test_block_draw_counts_sum_to_total_and_scale_with_block_size(self):
        draw_counts = np.array(
            [
                sample_block_draw_counts(block, 10, 45, 4000, seed=1)
                for block in range(5)
            ]
        )
        assert (draw_counts.sum(axis=0) == 45).all()
        assert draw_counts.mean(axis=1) == pytest.approx([10, 10, 10, 10, 5], abs=0.2)

    def test_band_matches_numpy_resampling_and_is_deterministic(self, spark):
        rng = np.random.default_rng(1)
        x = rng.lognormal(3, 1, 150).round()
        y = x * rng.lognormal(2, 0.5, 150)
        edge_case_rows = [("flat", 1.0, 1.0)] * 3 + [("all", None, 1.0)]
        df = spark.createDataFrame(
            [("all", *p) for p in zip(x.tolist(), y.tolist())] + edge_case_rows,
            ["g", "x", "y"],
        )

        def collect_band(input_df):
            band_df = compute_bootstrap_band(
                input_df, "x", "y", ["g"], points=5, block_rows=40
            )
            return sorted(
                collect_rows(band_df.select("grid_x", "band_low", "band_high"))
            )

        with settings(spark, {ROWS_PER_TASK_SETTING: 40}):
            actual = collect_band(df)
        assert collect_band(df.repartition(3)) == actual
        coefficients = np.array(
            [
                np.polyfit(x[indices], y[indices], 1)
                for indices in rng.integers(150, size=(5000, 150))
            ]
        )
        assert len(actual) == 5
        for grid_x, low, high in actual:
            predictions = coefficients[:, 0] * grid_x + coefficients[:, 1]
            assert 0.01 < (predictions < low).mean() < 0.045
            assert 0.01 < (predictions > high).mean() < 0.045


class TestSketches:
    def test_approx_quartiles_are_within_rank_tolerance(self, spark):
        base, row_count = 2**60, 300_000
        df = spark.range(base, base + row_count, numPartitions=6).withColumn(
            "g", F.lit(None).cast("string")
        )
        ((_, n, low, high, *quartiles),) = collect_rows(
            sketches.approx_quartiles(df, "id", ["g"])
        )
        assert (n, low, high) == (row_count, base, base + row_count - 1)
        assert [(value - base) / row_count for value in quartiles] == pytest.approx(
            [0.25, 0.5, 0.75], abs=0.005
        )

    def test_distinct_rollup_total_deduplicates_across_groups(self, spark):
        df = spark.range(300_000).selectExpr(
            "id div 100000 AS month", "string(id % 120000) AS buyer"
        )
        estimates_df = sketches.approx_distinct_rollup(df, "month", {"buyers": "buyer"})
        counts_by_month = {
            month: counts for month, *counts in collect_rows(estimates_df)
        }
        assert counts_by_month.pop(None) == [300_000, pytest.approx(120_000, rel=0.03)]
        assert counts_by_month == dict.fromkeys(
            range(3), [100_000, pytest.approx(100_000, rel=0.03)]
        )

    def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(self, spark):
        word_expr = "CASE WHEN id % 100 = 0 THEN 'at the share' WHEN id % 250 = 1 THEN 'below half' ELSE string(id) END"
        df = spark.range(0, 200_000, numPartitions=5).select(
            F.expr(word_expr).alias("word")
        )
        expected = ("at the share", pytest.approx(2000, abs=500), 200_000)
        assert collect_rows(sketches.heavy_hitters(df, "word", 0.01)) == [expected]
