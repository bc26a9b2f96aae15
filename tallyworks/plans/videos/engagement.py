"""Analyze how a video's duration, title, tags, likes and comments relate to its views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.binning import compute_histogram, summarize_scatter
from tallyworks.operators.bootstrap import compute_bootstrap_band
from tallyworks.operators.joins import union_all
from tallyworks.operators.regression import fit_confidence_band, linear_fit
from tallyworks.plans.videos.channels import CHANNEL_KEY
from tallyworks.plans.videos.ingest import COUNT_COLUMNS
from tallyworks.workspace import checkpoint

# Videos of two hours or more are mostly recorded live streams, which would flatten the histogram.
LIVE_STREAM_SECONDS = 7200
DURATION_BIN_SECONDS = 100


def duration_histogram(
    videos: DataFrame,
    below: int = LIVE_STREAM_SECONDS,
    width: int = DURATION_BIN_SECONDS,
) -> DataFrame:
    """Compute per-channel duration histograms with shared bins for videos shorter than ``below`` seconds."""
    filtered = videos.filter(F.col("duration_seconds") < below)
    return compute_histogram(
        filtered, "duration_seconds", width, CHANNEL_KEY
    ).withColumnRenamed("n", "video_count")


def duration_vs_engagement(videos: DataFrame) -> DataFrame:
    """Compute per-channel linear regressions and correlations of views, likes and comments against duration."""
    unpivoted = videos.unpivot(
        [*CHANNEL_KEY, "duration_seconds"], list(COUNT_COLUMNS), "metric", "count"
    )
    fits = linear_fit(unpivoted, "duration_seconds", "count", [*CHANNEL_KEY, "metric"])
    return fits.filter("n > 0").withColumnRenamed("n", "video_count")


def _unpivot_predictors(videos: DataFrame) -> DataFrame:
    return videos.unpivot(
        "view_count", ["like_count", "comment_count"], "predictor", "count"
    )


def engagement_vs_views(videos: DataFrame) -> DataFrame:
    """Fit separate linear regressions of views on likes and on comments, each with a 95% confidence band."""
    return fit_confidence_band(
        _unpivot_predictors(videos), "count", "view_count", ["predictor"]
    ).withColumnRenamed("n", "video_count")


def engagement_bootstrap_band(videos: DataFrame) -> DataFrame:
    """Fit the ``engagement_vs_views`` regressions with bootstrap bands, which account for a few extreme outliers."""
    return compute_bootstrap_band(
        _unpivot_predictors(videos), "count", "view_count", ["predictor"]
    )


def ratios_vs_views(videos: DataFrame) -> DataFrame:
    """Compute per-channel 2D histograms of the like and comment ratios (per thousand views) against views."""
    points = videos.withColumn("views", F.col("view_count").cast("double"))
    bins = summarize_scatter(
        points, ["like_ratio", "comment_ratio"], "views", CHANNEL_KEY
    )
    return bins.drop("y_mean").toDF(
        "metric", *CHANNEL_KEY, "ratio_bin", "views_bin", "video_count"
    )


def _build_views_grid(videos: DataFrame, feature_col: str, bin_col: str) -> DataFrame:
    bins = summarize_scatter(videos, [feature_col], "view_count", CHANNEL_KEY)
    return bins.drop("x_name").toDF(
        *CHANNEL_KEY, bin_col, "views_bin", "video_count", "mean_views"
    )


def title_length_vs_views(videos: DataFrame) -> DataFrame:
    """Compute a 2D histogram of title length against views for each channel."""
    return _build_views_grid(videos, "title_length", "length_bin")


def tags_vs_views(videos: DataFrame) -> DataFrame:
    """Compute a 2D histogram of tag count against views for each channel."""
    return _build_views_grid(videos, "tag_count", "tags_bin")


def duration_vs_views(videos: DataFrame) -> DataFrame:
    """Compute a 2D histogram of duration against views for each channel."""
    return _build_views_grid(videos, "duration_seconds", "duration_bin")


def interaction_scatter_grids(videos: DataFrame) -> DataFrame:
    """Compute 2D histograms of likes and comments against duration per channel, and of views against each overall."""
    videos = checkpoint(videos.select(*CHANNEL_KEY, "duration_seconds", *COUNT_COLUMNS))
    plot_specs = {
        "like_count": (["duration_seconds"], CHANNEL_KEY),
        "comment_count": (["duration_seconds"], CHANNEL_KEY),
        "view_count": (["like_count", "comment_count"], ()),
    }
    bins = union_all(
        summarize_scatter(videos, x_cols, y_col, group_cols).withColumn(
            "y_metric", F.lit(y_col)
        )
        for y_col, (x_cols, group_cols) in plot_specs.items()
    )
    return bins.selectExpr(
        "x_name AS x_metric",
        "y_metric",
        *CHANNEL_KEY,
        "x_bin",
        "y_bin",
        "n AS video_count",
    )
