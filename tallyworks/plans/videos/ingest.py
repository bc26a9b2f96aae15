"""Flatten saved API responses into tables. Failed and malformed responses produce no rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import array_length
from tallyworks.functions.numbers import per_thousand, whole_count
from tallyworks.functions.times import duration_seconds, parse_instant, weekday_name
from tallyworks.operators.duplicates import keep_first
from tallyworks.operators.paging import flatten_pages
from tallyworks.sources.responses import parse_responses, usable

RESPONSE_TABLES = (
    "channel_responses",
    "playlist_responses",
    "video_responses",
    "comment_responses",
)
COMMENTS_PER_VIDEO = 10
FREE_TEXT_COLUMNS = ("description", "tags")
COUNT_COLUMNS = ("view_count", "like_count", "comment_count")

# Maps each raw video column to its source (struct, field) in a response item.
VIDEO_FIELDS = {
    "channel_title": ("snippet", "channelTitle"),
    "title": ("snippet", "title"),
    "published_text": ("snippet", "publishedAt"),
    "description": ("snippet", "description"),
    "tags": ("snippet", "tags"),
    "comment_count": ("statistics", "commentCount"),
    "favorite_count": ("statistics", "favoriteCount"),
    "like_count": ("statistics", "likeCount"),
    "view_count": ("statistics", "viewCount"),
    "duration": ("contentDetails", "duration"),
    "definition": ("contentDetails", "definition"),
    "caption": ("contentDetails", "caption"),
}
_FEATURE_FIELDS = (
    "channel_title",
    "title",
    "published_text",
    "tags",
    "duration",
    *COUNT_COLUMNS,
)

# Schemas for the other API item types, limited to the fields that are used.
MINIMAL_ITEM_SCHEMA = "id string"
_CHANNEL_ITEM_SCHEMA = (
    "id string, snippet struct<title string>, "
    "statistics struct<subscriberCount string, viewCount string, videoCount string>, "
    "contentDetails struct<relatedPlaylists struct<uploads string>>"
)
_PLAYLIST_ITEM_SCHEMA = "contentDetails struct<videoId string>"
_COMMENT_ITEM_SCHEMA = (
    "snippet struct<topLevelComment struct<snippet struct<textOriginal string>>>"
)


def latest_first_order(*tiebreakers: str) -> list[Column]:
    """Return the sort order for deduplication, with the most recently fetched record first."""
    return [F.desc(name) for name in ("fetched_at", "response_id", *tiebreakers)]


def _explode_items(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "response_id", "fetched_at", F.posexplode("items").alias("item_pos", "item")
    )


def flatten_channels(responses: DataFrame) -> DataFrame:
    """Return the latest record for each channel, with typed columns."""
    records = _explode_items(
        parse_responses(responses, _CHANNEL_ITEM_SCHEMA)
    ).withColumn("channel_id", F.col("item.id"))
    return keep_first(
        records.dropna(subset=["channel_id"]),
        ["channel_id"],
        latest_first_order("item_pos"),
    ).select(
        "channel_id",
        F.col("item.snippet.title").alias("channel_name"),
        whole_count("item.statistics.subscriberCount").alias("subscribers"),
        whole_count("item.statistics.viewCount").alias("views"),
        whole_count("item.statistics.videoCount").alias("total_videos"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
    )


def _parse_playlist_pages(responses: DataFrame) -> DataFrame:
    return usable(parse_responses(responses, _PLAYLIST_ITEM_SCHEMA)).select(
        "response_id",
        "fetched_at",
        "pull_id",
        "playlist_id",
        F.col("page_token").alias("token"),
        F.col("next_page_token").alias("next_token"),
        F.col("items.contentDetails.videoId").alias("items"),
    )


def playlist_video_ids(responses: DataFrame) -> DataFrame:
    """Return the video IDs from each playlist pull, in pagination order."""
    pull_keys = ["pull_id", "playlist_id"]
    pages = keep_first(
        _parse_playlist_pages(responses), [*pull_keys, "token"], latest_first_order()
    )
    return flatten_pages(pages, pull_keys).withColumnRenamed("item", "video_id")


def distinct_playlist_videos(responses: DataFrame) -> DataFrame:
    """Return the distinct (playlist, video) pairs across all saved pages."""
    playlist_videos = _parse_playlist_pages(responses).select(
        "playlist_id", F.explode("items").alias("video_id")
    )
    return playlist_videos.dropna().distinct()


def parse_videos(responses: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse video responses, decoding only the fields needed for the given ``VIDEO_FIELDS`` columns."""
    fields_by_struct = defaultdict(list)
    for column in columns:
        struct_name, field = VIDEO_FIELDS[column]
        fields_by_struct[struct_name].append(
            f"{field} {'array<string>' if column == 'tags' else 'string'}"
        )
    struct_schemas = [
        f"{struct_name} struct<{', '.join(fields)}>"
        for struct_name, fields in fields_by_struct.items()
    ]
    return parse_responses(responses, ", ".join([MINIMAL_ITEM_SCHEMA, *struct_schemas]))


def explode_video_items(parsed: DataFrame, columns: Collection[str]) -> DataFrame:
    """Explode parsed video responses to one row per item, with source metadata and the given raw columns."""
    fields = (
        F.col(".".join(("item", *VIDEO_FIELDS[column]))).alias(column)
        for column in columns
    )
    return _explode_items(parsed).select(
        "response_id",
        "fetched_at",
        "item_pos",
        F.col("item.id").alias("video_id"),
        *fields,
    )


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Return every fetched version of each video with all fields as text, deduplicating redelivered responses."""
    deduplicated = keep_first(responses, ["response_id"], ["fetched_at"])
    return explode_video_items(
        parse_videos(deduplicated, VIDEO_FIELDS), VIDEO_FIELDS
    ).drop("fetched_at")


def video_features(responses: DataFrame, also: Collection[str] = ()) -> DataFrame:
    """Return typed features from each video's latest record, followed by the raw columns named in ``also``."""
    columns = dict.fromkeys((*_FEATURE_FIELDS, *also))
    records = explode_video_items(parse_videos(responses, columns), columns).dropna(
        subset=["video_id"]
    )
    # Convert types before deduplicating to reduce the shuffle size.
    typed = records.withColumns(
        {
            "published_at": parse_instant("published_text"),
            "tag_count": array_length("tags"),
            "duration_seconds": duration_seconds("duration"),
            **{name: whole_count(name) for name in COUNT_COLUMNS},
        }
    )
    return keep_first(typed, ["video_id"], latest_first_order("item_pos")).select(
        "video_id",
        "channel_title",
        "title",
        "published_at",
        weekday_name("published_at").alias("published_day"),
        *COUNT_COLUMNS,
        "tag_count",
        "duration_seconds",
        per_thousand("like_count", "view_count").alias("like_ratio"),
        per_thousand("comment_count", "view_count").alias("comment_ratio"),
        F.length("title").alias("title_length"),
        *also,
    )


def flatten_comments(
    responses: DataFrame, first: int | None = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Return up to ``first`` top-level comments (all if ``None``) from each video's latest usable response."""
    comment_texts = F.col("items.snippet.topLevelComment.snippet.textOriginal")
    threads = usable(parse_responses(responses, _COMMENT_ITEM_SCHEMA)).withColumn(
        "comments", comment_texts if first is None else F.slice(comment_texts, 1, first)
    )
    latest = keep_first(threads, ["video_id"], latest_first_order())
    return latest.select(
        "video_id", "comments", F.size("comments").alias("comments_kept")
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Count the rows, distinct responses and items in a response table by status and error code."""
    parsed = parse_responses(responses, MINIMAL_ITEM_SCHEMA)
    distinct_responses = parsed.groupBy(
        "response_id", "status", "error_code", array_length("items").alias("items")
    ).count()
    return distinct_responses.groupBy("status", "error_code").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("response_count"),
        F.sum("items").alias("item_count"),
    )
