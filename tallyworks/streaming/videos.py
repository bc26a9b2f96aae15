"""Streaming upserts of the latest statistics per video as API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import whole_count
from tallyworks.operators.duplicates import keep_first
from tallyworks.plans.videos.ingest import (
    COUNT_COLUMNS,
    latest_first_order,
    parse_videos,
    explode_video_items,
)
from tallyworks.sources.responses import USABLE, get_failed_responses
from tallyworks.sources.results import ResultFolder
from tallyworks.sources.updatable import UpdatableTable
from tallyworks.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    stream_table,
)
from tallyworks.workspace import checkpoint

_FIELDS = ("title", *COUNT_COLUMNS)
_STATISTICS_SCHEMA = (
    "video_id string, response_id bigint, fetched_at timestamp_ntz, item_pos int, title string, "
    "view_count bigint, like_count bigint, comment_count bigint"
)


def _get_latest_video_records(copies: DataFrame) -> DataFrame:
    return keep_first(copies, ["video_id"], latest_first_order("item_pos"))


def stream_video_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new responses into the video statistics table. An older record never overwrites a newer one.

    Unusable responses are quarantined under ``failed_video_responses``.
    """
    results = ResultFolder(spark, output_dir)
    statistics = UpdatableTable(
        spark,
        results.claim("video_statistics"),
        _STATISTICS_SCHEMA,
        _get_latest_video_records,
    )

    def upsert(responses: DataFrame, batch_id: int) -> None:
        failed_body = F.when(F.col("status") != USABLE, F.col("body"))
        parsed = checkpoint(
            parse_videos(responses, _FIELDS).withColumn("body", failed_body)
        )
        results.store(
            f"failed_video_responses/batch={batch_id}", get_failed_responses(parsed)
        )
        video_records = explode_video_items(parsed, _FIELDS).dropna(subset=["video_id"])
        statistics.apply(
            video_records.withColumns(
                {name: whole_count(name) for name in COUNT_COLUMNS}
            ),
            batch_id,
        )

    responses = stream_table(spark, data_dir, "video_responses", files_per_batch)
    process_available_batches(
        responses, results.claim("video_statistics_progress"), upsert
    )
    return statistics.read().drop("item_pos")
