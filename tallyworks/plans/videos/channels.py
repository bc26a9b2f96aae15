"""Compare channels by size, view count distribution and upload schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_divide, format_scaled_number
from tallyworks.functions.times import WEEKDAYS
from tallyworks.operators.distributions import estimate_density, summarize_distribution
from tallyworks.operators.ordering import reindex, top_k_per_group, with_rank
from tallyworks.operators.sketches import approx_quartiles
from tallyworks.operators.tabulation import pivot_counts, value_counts

CHANNEL_KEY = ("channel_title",)
LATEST_VIDEO_COUNT = 50


def channel_ranking(channels: DataFrame) -> DataFrame:
    """Rank channels by subscribers and add chart labels for subscribers and views."""
    ranked = with_rank(
        channels.select("channel_id", "channel_name", "subscribers", "views"),
        "subscribers",
    )
    return ranked.withColumns(
        {
            "subscribers_label": format_scaled_number("subscribers", "K"),
            "views_label": format_scaled_number("views", "M"),
        }
    )


def channel_efficiency(channels: DataFrame) -> DataFrame:
    """Rank channels by views per subscriber per video, using the channel totals reported by the API."""
    efficiency = safe_divide("views", "subscribers", "total_videos").alias("efficiency")
    return with_rank(
        channels.select("channel_id", "channel_name", efficiency), "efficiency"
    )


def get_latest_videos(videos: DataFrame, k: int = LATEST_VIDEO_COUNT) -> DataFrame:
    """Return each channel's ``k`` most recently published videos."""
    dated_videos = videos.filter(F.col("published_at").isNotNull())
    latest = top_k_per_group(
        dated_videos,
        CHANNEL_KEY,
        [F.desc("published_at"), "video_id"],
        k,
        name="recency_no",
    )
    return latest.select(
        "video_id", "channel_title", "recency_no", "published_at", "view_count"
    )


def views_summary(videos: DataFrame) -> DataFrame:
    """Compute box plot statistics of video view counts per channel."""
    summary = summarize_distribution(videos, "view_count", CHANNEL_KEY, "video_id")
    return summary.withColumnsRenamed({"n": "video_count", "median": "median_views"})


def approx_views_quartiles(videos: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quartiles of views per channel without sorting."""
    column_mapping = {
        "n": "video_count",
        "low": "min_views",
        "high": "max_views",
        "median": "median_views",
    }
    return approx_quartiles(videos, "view_count", CHANNEL_KEY).withColumnsRenamed(
        column_mapping
    )


def views_density(videos: DataFrame) -> DataFrame:
    """Estimate the density of video view counts per channel, for violin plots."""
    return estimate_density(videos, "view_count", CHANNEL_KEY).withColumnRenamed(
        "grid_value", "grid_views"
    )


def uploads_by_weekday(videos: DataFrame) -> DataFrame:
    """Count uploads per weekday, Monday to Sunday. The count is null for days with no uploads."""
    uploads = value_counts(videos, "published_day", name="upload_count")
    return reindex(uploads, "published_day", WEEKDAYS, "day_no").select(
        "day_no", *uploads.columns
    )


def uploads_by_weekday_channel(videos: DataFrame) -> DataFrame:
    """Count uploads per channel and weekday, omitting days with no uploads."""
    return value_counts(videos, "published_day", CHANNEL_KEY, name="upload_count")


def upload_schedule(videos: DataFrame) -> DataFrame:
    """Pivot upload counts to one row per channel and one column per weekday."""
    pivoted = pivot_counts(videos, CHANNEL_KEY, "published_day", WEEKDAYS)
    return pivoted.toDF(*map(str.lower, pivoted.columns))
