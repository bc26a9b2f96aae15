"""Merge the two manually loaded tables into a typed panel with one row per location and day and canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import signed_count
from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    null_safe_join,
    group_size_agg,
    skew_aware_join,
)
from tallyworks.workspace import checkpoint

METRIC_COLUMNS = (
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_vaccinations",
)
_STRING_COUNT_COLUMNS = METRIC_COLUMNS[3:]


def _most_frequent_value(
    variants: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the most frequent non-null value and the row count per key, breaking ties by code point order."""
    frequencies = variants.groupBy(key_col, value_col).agg(
        F.sum(GROUP_SIZE_COLUMN).alias("votes")
    )
    mode = F.min(F.when(F.isnotnull(value_col), F.struct(-F.col("votes"), value_col)))[
        value_col
    ]
    return frequencies.groupBy(key_col).agg(
        mode.alias(value_col), F.sum("votes").alias(GROUP_SIZE_COLUMN)
    )


def clean_panel(
    deaths: DataFrame, vaccinations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panel and the raw rows quarantined because no row with the same name has an ISO code.

    Locations are keyed by ``iso_code``. Canonical codes and names come from pre-aggregated variant counts, so
    the full data is shuffled only once, after partial aggregation. Each metric takes its daily maximum.
    """
    combined = deaths.withColumn("from_deaths", F.lit(True)).unionByName(
        vaccinations.withColumn("from_deaths", F.lit(False)), allowMissingColumns=True
    )
    trimmed_name = F.trim("location_name")
    rows = combined.withColumn("name_key", F.lower(trimmed_name))
    variants = checkpoint(
        rows.groupBy(
            "iso_code", "name_key", trimmed_name.alias("location_name"), "continent"
        ).agg(group_size_agg())
    )
    code_lookup = _most_frequent_value(
        variants, "name_key", "iso_code"
    ).withColumnRenamed("iso_code", "usual_code")
    resolved_variants = null_safe_join(
        variants, code_lookup.drop(GROUP_SIZE_COLUMN), ["name_key"]
    )
    resolved_variants = resolved_variants.withColumn(
        "iso_code", F.coalesce("iso_code", "usual_code")
    )
    continents = _most_frequent_value(resolved_variants, "iso_code", "continent").drop(
        GROUP_SIZE_COLUMN
    )
    locations = _most_frequent_value(
        resolved_variants, "iso_code", "location_name"
    ).join(continents, "iso_code")

    missing_code_rows = skew_aware_join(
        rows.filter(F.isnull("iso_code")), code_lookup, ["name_key"]
    )
    filled = missing_code_rows.withColumn("iso_code", F.col("usual_code")).drop(
        "usual_code"
    )
    typed = (
        rows.union(filled)
        .dropna(subset=["iso_code"])
        .withColumns({name: signed_count(name) for name in _STRING_COUNT_COLUMNS})
    )
    daily = typed.groupBy(
        "iso_code", F.col("report_date").cast("date").alias("report_day")
    ).agg(
        *(F.max(metric).alias(metric) for metric in METRIC_COLUMNS),
        F.count_if("from_deaths").alias("death_rows"),
        F.count_if(~F.col("from_deaths")).alias("vaccination_rows"),
        F.greatest(
            F.lit(False), *(F.min(metric) < F.max(metric) for metric in METRIC_COLUMNS)
        ).alias("conflicting"),
    )
    panel = skew_aware_join(daily, locations, ["iso_code"], salt_by="report_day")
    quarantined = missing_code_rows.filter(F.isnull("usual_code")).select(
        *combined.columns
    )
    return (
        panel.select(
            *daily.columns[:2], "location_name", "continent", *daily.columns[2:]
        ),
        quarantined,
    )
