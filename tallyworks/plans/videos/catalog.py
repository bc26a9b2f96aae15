"""Build the video catalog by joining channels to their playlists, videos and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import null_safe_join


def join_channel_playlists(
    channels: DataFrame, playlist_videos: DataFrame
) -> DataFrame:
    """Join channels to their playlist videos, returning one row per channel and video."""
    return null_safe_join(
        playlist_videos,
        channels.select("channel_id", "channel_name", "playlist_id"),
        ["playlist_id"],
    )


def listed_videos(
    listings: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Left-join distinct playlist videos to features and comments, adding ``has_details`` and ``has_comments``."""
    video_ids = listings.select("video_id").distinct()
    joined = video_ids.join(
        videos.withColumn("has_details", F.lit(True)), "video_id", "left"
    ).join(comments.withColumn("has_comments", F.lit(True)), "video_id", "left")
    return joined.fillna(False, ["has_details", "has_comments"])


def join_video_details(listings: DataFrame, enriched_videos: DataFrame) -> DataFrame:
    """Return one row per channel and playlist video whose details have been fetched."""
    return null_safe_join(
        listings, enriched_videos.filter("has_details"), ["video_id"]
    ).select(
        "channel_id",
        "video_id",
        "channel_name",
        "playlist_id",
        "title",
        "published_at",
        "view_count",
        "has_comments",
        "comments_kept",
    )


def catalog_gaps(enriched_videos: DataFrame) -> DataFrame:
    """Return the playlist videos whose details or comments still need to be fetched."""
    return enriched_videos.filter("NOT has_details OR NOT has_comments").select(
        "video_id", "has_details", "has_comments"
    )
