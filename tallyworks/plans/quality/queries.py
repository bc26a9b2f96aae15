"""Profiling queries over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import union_all
from tallyworks.operators.profiling import profile_columns
from tallyworks.sources.tables import get_table_path

PROFILED_TABLES = ("movies", "order_lines", "housing_sales", "epidemic_deaths")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, schema and per-column null counts of each raw table."""
    return union_all(
        profile_columns(spark.read.parquet(get_table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
