"""Queries for profiling the raw housing sales in a data directory before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.housing import cleaning
from tallyworks.sources.tables import read_table


def housing_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate addresses from the same parcel for each sale with a null address."""
    return cleaning.address_candidates(read_table(spark, data_dir, "housing_sales"))


def housing_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that deduplication would drop, each with the id of the retained sale."""
    return cleaning.duplicate_sales(read_table(spark, data_dir, "housing_sales"))


def housing_vacant_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per ``sold_as_vacant`` value before and after normalisation."""
    return cleaning.vacant_flag_counts(read_table(spark, data_dir, "housing_sales"))


def housing_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales of the same property across parcel or address changes."""
    return cleaning.property_groups(read_table(spark, data_dir, "housing_sales"))
