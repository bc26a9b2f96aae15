"""Streaming sales totals and product co-occurrence counts, updated as order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.sales.cleaning import (
    ORDER_FIELDS,
    valid_order_time,
    typed_lines,
    empty_strings_to_null,
)
from tallyworks.plans.sales.orders import pair_increments
from tallyworks.sources.results import ResultFolder
from tallyworks.streaming.batches import (
    FILES_PER_BATCH,
    accumulate_sums,
    deduplicate_stream,
    stream_table,
)

WINDOW_DURATION = "6 hours"
# Lines with the same order and product are salted across at most this many tasks.
_DEDUP_SALT_BUCKETS = 64


def _stream_order_rows(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return empty_strings_to_null(
        stream_table(spark, data_dir, "order_lines", files_per_batch)
    )


def _serialize_fields(valid_lines: DataFrame) -> DataFrame:
    """Serialize each valid row to a comma-separated ``line``. Two lines are equal only if all six fields match.

    Valid numbers and dates contain no commas and the address comes last, so only the product needs escaping.
    """
    product = F.replace(
        F.replace("product", F.lit("%"), F.lit("%25")), F.lit(","), F.lit("%2C")
    )
    escaped = valid_lines.withColumn("product", product).fillna("", list(ORDER_FIELDS))
    return escaped.select(F.concat_ws(",", *ORDER_FIELDS).alias("line"))


def _deserialize_fields(lines: DataFrame) -> DataFrame:
    """Parse the output of ``_serialize_fields`` back into the six order fields."""
    fields = F.split("line", ",", len(ORDER_FIELDS))
    escaped = lines.select(
        *(fields[index].alias(name) for index, name in enumerate(ORDER_FIELDS))
    )
    product = F.replace(
        F.replace("product", F.lit("%2C"), F.lit(",")), F.lit("%25"), F.lit("%")
    )
    return empty_strings_to_null(escaped.withColumn("product", product))


def _stream_deduplicated_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream deduplicated order lines, dropping invalid ones first to keep them out of the state store.

    The deduplication key is a single string because each column adds an offset and padding to shuffle and state rows.
    """
    valid_lines = _stream_order_rows(spark, data_dir, files_per_batch).filter(
        valid_order_time().isNotNull()
    )
    return _deserialize_fields(
        deduplicate_stream(_serialize_fields(valid_lines), ["line"])
    )


def _compute_monthly_increments(lines: DataFrame) -> DataFrame:
    return typed_lines(lines).select(
        F.year("ordered_at").alias("order_year"),
        "order_month",
        F.lit(1).alias("line_count"),
        F.col("quantity_ordered").alias("units"),
        F.col("amount").alias("revenue"),
    )


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the line count, units and revenue per year and month."""
    lines = _stream_deduplicated_lines(spark, data_dir, files_per_batch)
    results = ResultFolder(spark, output_dir)
    return accumulate_sums(
        lines,
        _compute_monthly_increments,
        ["order_year", "order_month"],
        results,
        "monthly_totals",
    )


def _compute_window_increments(lines: DataFrame) -> DataFrame:
    return typed_lines(lines).select(
        F.window("ordered_at", WINDOW_DURATION)["start"].alias("window_start"),
        "city_state",
        F.lit(1).alias("line_count"),
        F.col("amount").alias("revenue"),
    )


def stream_city_sales_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each city's line count and revenue per six-hour tumbling window of order time."""
    lines = _stream_deduplicated_lines(spark, data_dir, files_per_batch)
    results = ResultFolder(spark, output_dir)
    return accumulate_sums(
        lines,
        _compute_window_increments,
        ["window_start", "city_state"],
        results,
        "city_windows",
    )


def stream_product_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the number of orders containing each product pair.

    Per-order state holds the products and the timestamps of the batches they arrived in. Products are
    deduplicated first, so state size is bounded by the number of distinct products rather than order lines.
    Each micro-batch generates only the pairs that are new to an order.
    """
    lines = typed_lines(_stream_order_rows(spark, data_dir, files_per_batch)).dropna(
        subset=["product"]
    )
    # The salt doesn't affect the counts. Keeping it constant per input partition lets it compress well in the shuffle.
    salt = F.pmod(F.spark_partition_id().cast("bigint"), _DEDUP_SALT_BUCKETS)
    salted = lines.select("order_id", "product", salt.alias("salt"))
    timestamped = salted.dropDuplicates().withColumn(
        "batch_time", F.current_timestamp()
    )
    baskets = timestamped.groupBy("order_id").agg(
        F.collect_set(F.struct("batch_time", "product")).alias("arrivals")
    )
    results = ResultFolder(spark, output_dir)
    updated_baskets = baskets.withColumn("this_batch", F.current_timestamp())
    return accumulate_sums(
        updated_baskets,
        pair_increments,
        ["product_1", "product_2"],
        results,
        "product_pairs",
    )
