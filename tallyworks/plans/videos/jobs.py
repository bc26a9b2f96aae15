"""Video jobs that write their results to storage. Each is safe to rerun with the same output directory."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import union_all
from tallyworks.operators.linear_model import root_mean_squared_error
from tallyworks.operators.profiling import profile_columns
from tallyworks.plans.videos import (
    catalog,
    channels,
    engagement,
    forecast,
    ingest,
    topics,
    words,
)
from tallyworks.sources import files
from tallyworks.sources.responses import parse_responses, get_failed_responses
from tallyworks.sources.results import (
    ResultFolder,
    count_rows_per_table,
    run_concurrently,
)
from tallyworks.sources.tables import read_checked_table
from tallyworks.workspace import checkpoint, checkpoint_with_metrics

# Maps each base table of the engagement report to its (source table, transform).
_BASE_TABLES = {
    "flatten_channels": ("channel_responses", ingest.flatten_channels),
    "video_features": ("video_responses", ingest.video_features),
    "flatten_comments": ("comment_responses", ingest.flatten_comments),
}


def video_catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog, channel, video and comment tables, plus gaps and failed responses; return the catalog."""
    raw_tables = {
        name: read_checked_table(spark, data_dir, name)
        for name in ingest.RESPONSE_TABLES
    }
    results = ResultFolder(spark, output_dir)
    channel_table = results.store(
        "channels", ingest.flatten_channels(raw_tables["channel_responses"])
    )
    listings = checkpoint(
        catalog.join_channel_playlists(
            channel_table,
            ingest.distinct_playlist_videos(raw_tables["playlist_responses"]),
        )
    )
    videos = ingest.video_features(raw_tables["video_responses"])
    comments = ingest.flatten_comments(raw_tables["comment_responses"])
    enriched_videos, metrics = checkpoint_with_metrics(
        catalog.listed_videos(listings, videos, comments),
        listed_videos=F.count("*"),
        without_details=F.count_if(~F.col("has_details")),
        without_comment_response=F.count_if(~F.col("has_comments")),
    )
    failures = union_all(
        get_failed_responses(
            parse_responses(responses, ingest.MINIMAL_ITEM_SCHEMA)
        ).withColumn("table_name", F.lit(name))
        for name, responses in raw_tables.items()
    )
    stored_tables = results.store_all(
        {
            "catalog": lambda: catalog.join_video_details(listings, enriched_videos),
            "videos": lambda: enriched_videos.filter("has_details").select(
                *videos.columns
            ),
            "comments": lambda: enriched_videos.filter(
                "has_details AND has_comments"
            ).select(*comments.columns),
            "catalog_gaps": lambda: catalog.catalog_gaps(enriched_videos),
            "failed_responses": lambda: failures,
        }
    )
    results.report("catalog_report", metrics)
    return stored_tables["catalog"]


def video_tables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the channel, video and comment tables to CSV and return the records read back from the files."""
    read_raw_table = partial(read_checked_table, spark, data_dir)
    results = ResultFolder(spark, output_dir)
    tables = {
        "channels": ingest.flatten_channels(read_raw_table("channel_responses")),
        "videos": ingest.video_features(
            read_raw_table("video_responses"), also=ingest.FREE_TEXT_COLUMNS
        ),
        "comments": ingest.flatten_comments(read_raw_table("comment_responses")),
    }
    column_mappings = {
        "channels": {
            "channel_id": "record_id",
            "channel_name": "title",
            "views": "view_count",
        },
        "videos": {"video_id": "record_id", "tags": "text_list"},
        "comments": {"video_id": "record_id", "comments": "text_list"},
    }
    export_tasks = {
        name: partial(results.export, name, table) for name, table in tables.items()
    }
    records = union_all(
        table.withColumnsRenamed(column_mappings[name]).withColumn(
            "dataset", F.lit(name)
        )
        for name, table in run_concurrently(spark, export_tasks).items()
    )
    # Record IDs are never null, so a null read back from CSV was originally an empty string.
    return records.fillna("", ["record_id"]).select(
        "dataset",
        "record_id",
        "title",
        "description",
        "published_at",
        "view_count",
        "text_list",
    )


def _load_or_build_base_table(
    results: ResultFolder, data_dir: str, name: str, edition: str
) -> DataFrame:
    """Load the stored base table if its completion marker matches ``edition``; otherwise build and store it."""
    marker_path = results.path(f"{name}/_edition")
    if files.read_text(results.spark, marker_path) == edition:
        return results.load(name)
    source_table, transform = _BASE_TABLES[name]
    table = results.store(
        name, transform(read_checked_table(results.spark, data_dir, source_table))
    )
    null_counts = (
        profile_columns(table).filter("has_null").select("column_name", "null_count")
    )
    results.report(f"{name}_nulls", dict(null_counts.collect()))
    files.write_text(results.spark, marker_path, edition)
    return table


def video_engagement_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write the three base tables and the analysis tables derived from them, and return their row counts.

    Reruns reuse completed base tables without reading the raw responses. ``refresh`` rebuilds them under a new
    version ID (``edition``), so the next run resumes an interrupted refresh instead of mixing old and new tables.
    """
    results = ResultFolder(spark, output_dir)
    edition = None if refresh else files.read_text(spark, results.path("_edition"))
    if not edition:
        edition = uuid.uuid4().hex
        files.write_text(spark, results.path("_edition"), edition)
    stop_words = read_checked_table(spark, data_dir, "stop_words")
    base_tables = run_concurrently(
        spark,
        {
            name: partial(_load_or_build_base_table, results, data_dir, name, edition)
            for name in _BASE_TABLES
        },
    )
    videos = base_tables["video_features"]
    analyses = {
        "comment_topics": partial(
            words.comment_topics, base_tables["flatten_comments"], stop_words
        ),
        "title_topics": partial(words.title_topics, videos, stop_words),
        "views_by_channel": partial(channels.views_summary, videos),
        "views_density_by_channel": partial(channels.views_density, videos),
        "channel_ranking": partial(
            channels.channel_ranking, base_tables["flatten_channels"]
        ),
        "channel_efficiency": partial(
            channels.channel_efficiency, base_tables["flatten_channels"]
        ),
        "uploads_by_weekday": partial(channels.uploads_by_weekday, videos),
        "uploads_by_weekday_channel": partial(
            channels.uploads_by_weekday_channel, videos
        ),
        "duration_histogram": partial(engagement.duration_histogram, videos),
        "duration_vs_engagement": partial(engagement.duration_vs_engagement, videos),
        "engagement_vs_views": partial(engagement.engagement_vs_views, videos),
        "ratios_vs_views": partial(engagement.ratios_vs_views, videos),
        "title_length_vs_views": partial(engagement.title_length_vs_views, videos),
        "tags_vs_views": partial(engagement.tags_vs_views, videos),
    }
    return count_rows_per_table(base_tables | results.store_all(analyses))


def video_views_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict log views for videos published from 2022 onward and report the model and baseline RMSE."""
    videos = ingest.video_features(
        read_checked_table(spark, data_dir, "video_responses")
    )
    results = ResultFolder(spark, output_dir)
    slopes, predictions = forecast.forecast_views(videos)
    stored_predictions = results.store("predicted_views", predictions)
    metrics = stored_predictions.agg(
        F.count("*").alias("later_videos"),
        root_mean_squared_error("log_views", "predicted_log_views").alias(
            "model_error"
        ),
        root_mean_squared_error("log_views", "baseline_log_views").alias(
            "baseline_error"
        ),
    )
    results.report("forecast_report", {"slopes": slopes, **metrics.first().asDict()})
    return stored_predictions.drop("baseline_log_views")


def video_topic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a topic model on video text, write each video's topic and return per-topic performance metrics."""
    videos = ingest.video_features(
        read_checked_table(spark, data_dir, "video_responses"), ingest.FREE_TEXT_COLUMNS
    )
    topic_assignments = topics.assign_topics(
        videos, read_checked_table(spark, data_dir, "stop_words")
    )
    results = ResultFolder(spark, output_dir)
    return results.store(
        "topics",
        topics.topic_performance(results.store("video_topics", topic_assignments)),
    )
