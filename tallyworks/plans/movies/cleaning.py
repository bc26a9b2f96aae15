"""Drop incomplete and duplicate rows from the raw movies table, which has no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import all_of
from tallyworks.functions.numbers import truncated
from tallyworks.functions.text import empty_to_null
from tallyworks.functions.times import extract_year


def _empty_strings_to_null(movies: DataFrame) -> DataFrame:
    return movies.withColumns(
        {
            name: empty_to_null(name)
            for name, dtype in movies.dtypes
            if dtype == "string"
        }
    )


def clean_movies(movies: DataFrame) -> DataFrame:
    """Drop rows with null or empty fields, deduplicate, truncate amounts to integers and add ``correct_year``.

    ``correct_year`` is extracted from the release date, which often disagrees with ``listed_year``.
    """
    no_empty_strings = all_of(
        F.col(name) != "" for name, dtype in movies.dtypes if dtype == "string"
    )
    deduplicated = movies.filter(no_empty_strings).dropna().distinct()
    return deduplicated.withColumns(
        {
            "budget": truncated("budget"),
            "gross": truncated("gross"),
            "correct_year": extract_year("released"),
        }
    )


def raw_counts(movies: DataFrame) -> DataFrame:
    """Return one row with ``rows_read``, ``repeats_dropped``, ``incomplete_dropped`` and raw ``nulls`` per column.

    Incomplete rows are counted after deduplication.
    """
    row_count = F.col("count")
    is_complete = all_of(F.col(name).isNotNull() for name in movies.columns)
    null_counts = [
        F.zeroifnull(F.sum(F.when(F.col(name).isNull(), row_count))).alias(name)
        for name in movies.columns
    ]
    distinct_rows = _empty_strings_to_null(movies).groupBy(*movies.columns).count()
    return distinct_rows.agg(
        F.zeroifnull(F.sum(row_count)).alias("rows_read"),
        F.zeroifnull(F.sum(row_count - 1)).alias("repeats_dropped"),
        F.count_if(~is_complete).alias("incomplete_dropped"),
        F.struct(*null_counts).alias("nulls"),
    )


def compute_cleaning_stats(cleaned: DataFrame) -> DataFrame:
    """Return one row with the ``rows_kept``, ``listed_year_differs`` and ``no_release_year`` counts."""
    return cleaned.agg(
        F.count("*").alias("rows_kept"),
        F.count_if(F.col("listed_year") != F.col("correct_year")).alias(
            "listed_year_differs"
        ),
        F.count_if(F.col("correct_year").isNull()).alias("no_release_year"),
    )
