"""Video queries over the saved API responses in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.correlation import correlation_matrix, rank_correlations
from tallyworks.operators.joins import union_all
from tallyworks.plans.videos import catalog, channels, engagement, ingest
from tallyworks.sources.tables import read_table


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _load_all_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_comments(
        read_table(spark, data_dir, "comment_responses"), first=None
    )


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each channel, with its subscriber, view and video counts."""
    return ingest.flatten_channels(read_table(spark, data_dir, "channel_responses"))


def playlist_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video IDs from each playlist pull, in pagination order."""
    return ingest.playlist_video_ids(read_table(spark, data_dir, "playlist_responses"))


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of every fetched version of each video."""
    return ingest.flatten_videos(read_table(spark, data_dir, "video_responses"))


def video_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed features from each video's latest record."""
    return ingest.video_features(read_table(spark, data_dir, "video_responses"))


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten top-level comments for each video."""
    return ingest.flatten_comments(read_table(spark, data_dir, "comment_responses"))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses in each response table by status and error code."""
    return union_all(
        ingest.audit_responses(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ingest.RESPONSE_TABLES
    )


def video_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist videos whose details or comments still need to be fetched."""
    playlist_videos = ingest.distinct_playlist_videos(
        read_table(spark, data_dir, "playlist_responses")
    )
    listings = catalog.join_channel_playlists(
        flatten_channels(spark, data_dir), playlist_videos
    )
    videos = video_features(spark, data_dir)
    comments = flatten_comments(spark, data_dir)
    return catalog.catalog_gaps(catalog.listed_videos(listings, videos, comments))


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by subscriber count."""
    return channels.channel_ranking(flatten_channels(spark, data_dir))


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by views per subscriber per video."""
    return channels.channel_efficiency(flatten_channels(spark, data_dir))


def latest_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 50 latest videos, giving comparable samples across channels."""
    return channels.get_latest_videos(video_features(spark, data_dir))


def views_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize video view counts per channel, including the median and the number of outliers."""
    return channels.views_summary(video_features(spark, data_dir))


def approx_views_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of video view counts per channel."""
    return channels.approx_views_quartiles(video_features(spark, data_dir))


def views_density_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of video view counts per channel."""
    return channels.views_density(video_features(spark, data_dir))


def uploads_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads per weekday."""
    return channels.uploads_by_weekday(video_features(spark, data_dir))


def uploads_by_weekday_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads per channel and weekday."""
    return channels.uploads_by_weekday_channel(video_features(spark, data_dir))


def upload_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each channel's upload counts by weekday, including days with no uploads."""
    return channels.upload_schedule(video_features(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of video durations for each channel."""
    return engagement.duration_histogram(video_features(spark, data_dir))


def duration_vs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress views, likes and comments on video duration for each channel."""
    return engagement.duration_vs_engagement(video_features(spark, data_dir))


def duration_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel 2D histograms of duration against views to reveal nonlinear patterns."""
    return engagement.duration_vs_views(video_features(spark, data_dir))


def engagement_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress views on likes and on comments, with confidence bands."""
    return engagement.engagement_vs_views(video_features(spark, data_dir))


def engagement_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence bands for the regressions of views on likes and on comments."""
    return engagement.engagement_bootstrap_band(video_features(spark, data_dir))


def ratios_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel 2D histograms of the like and comment ratios against views."""
    return engagement.ratios_vs_views(video_features(spark, data_dir))


def title_length_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of title length against views for each channel."""
    return engagement.title_length_vs_views(video_features(spark, data_dir))


def tags_vs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of tag count against views for each channel."""
    return engagement.tags_vs_views(video_features(spark, data_dir))


def video_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pairwise correlations between numeric video features, as a cross-check on the plots."""
    return rank_correlations(correlation_matrix(video_features(spark, data_dir)))


def interaction_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of likes and comments against duration, and of views against likes and comments."""
    return engagement.interaction_scatter_grids(video_features(spark, data_dir))
