"""Completeness checks, previews and sampling for raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordering import select_every_nth_row, top_k_per_group
from tallyworks.operators.profiling import find_rows_with_nulls
from tallyworks.plans.sales.cleaning import ORDER_FIELDS, empty_strings_to_null

PREVIEW_ROWS = 10
SAMPLE_START = 7
SAMPLE_STEP = 2


def find_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Return rows with null or empty fields, listing the missing fields and flagging fully blank rows."""
    return find_rows_with_nulls(empty_strings_to_null(raw), ORDER_FIELDS).select(
        "line_id",
        "source_file",
        F.size("missing").alias("missing_count"),
        F.array_join("missing", ",").alias("missing_fields"),
        (F.size("missing") == len(ORDER_FIELDS)).alias("is_blank"),
    )


def preview_files(raw: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of each source file, with the file's total row count."""
    preview_df = top_k_per_group(
        raw, ["source_file"], ["line_id"], num_rows, name="row_no"
    )
    row_counts_df = raw.groupBy("source_file").agg(F.count("*").alias("file_rows"))
    return preview_df.join(row_counts_df, "source_file").select(
        "source_file", "row_no", "file_rows", "line_id", *ORDER_FIELDS
    )


def systematic_sample(
    raw: DataFrame, start: int = SAMPLE_START, step: int = SAMPLE_STEP
) -> DataFrame:
    """Select every ``step``-th row after sorting by product, so each product is sampled proportionally."""
    lines_df = raw.select("line_id", "order_id", "product")
    return select_every_nth_row(
        lines_df, [F.asc_nulls_last("product"), "line_id"], start, step
    ).select("row_pos", *lines_df.columns)
