"""Validate the manually loaded tables and upsert later releases into a stored deaths table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import signed_count
from tallyworks.operators.duplicates import keep_first
from tallyworks.operators.joins import upsert_rows
from tallyworks.operators.skew import group_size_agg, skew_aware_join, size_stats_agg
from tallyworks.plans.epidemic.cases import LOCATION_DATE_KEY
from tallyworks.sources import files
from tallyworks.sources.tables import SCHEMAS
from tallyworks.sources.updatable import UpdatableTable
from tallyworks.sources.versions import (
    InputChangedError,
    TableVersion,
    commit_version,
    fingerprint,
    get_latest_version,
)
from tallyworks.workspace import checkpoint_with_metrics

REVISED_DEATHS_SCHEMA = (
    SCHEMAS["epidemic_deaths"] + ", revision_id bigint, released_at timestamp_ntz"
)


def _count_unparseable(*columns: str) -> Column:
    flags = (
        (F.col(name).isNotNull() & signed_count(name).isNull()).cast("int")
        for name in columns
    )
    return sum(flags).alias("unreadable")


def find_load_issues(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return the (location, date) join keys that are missing, duplicated or have unparseable counts in either table."""
    death_checks = deaths.select(
        *LOCATION_DATE_KEY,
        F.lit(True).alias("is_death"),
        _count_unparseable("total_deaths", "new_deaths"),
    )
    dose_checks = vaccinations.select(
        *LOCATION_DATE_KEY,
        F.lit(False).alias("is_death"),
        _count_unparseable("new_vaccinations"),
    )
    counts_by_key = (
        death_checks.unionByName(dose_checks)
        .groupBy(*LOCATION_DATE_KEY)
        .agg(
            F.count_if("is_death").alias("death_rows"),
            F.count_if(~F.col("is_death")).alias("vaccination_rows"),
            F.sum("unreadable").alias("unreadable_counts"),
        )
    )
    return counts_by_key.filter(
        "death_rows != 1 OR vaccination_rows != 1 OR unreadable_counts > 0"
    )


def _get_latest_revisions(revisions: DataFrame, *tiebreakers: str) -> DataFrame:
    return keep_first(
        revisions,
        LOCATION_DATE_KEY,
        [F.desc("released_at"), F.desc("revision_id"), *tiebreakers],
    )


def _with_null_revision_columns(deaths: DataFrame) -> DataFrame:
    return deaths.selectExpr(
        "*", "bigint(NULL) AS revision_id", "cast(NULL AS timestamp_ntz) AS released_at"
    )


def merge_releases(rows: DataFrame) -> DataFrame:
    """Replace all rows for each revised location and date with the latest revision.

    Rows from the initial load have a null ``revision_id``. Precedence depends only on release time and id,
    so the merge is idempotent and independent of arrival order.
    """
    is_revision = F.col("revision_id").isNotNull()
    return upsert_rows(
        rows.filter(~is_revision),
        _get_latest_revisions(rows.filter(is_revision)),
        LOCATION_DATE_KEY,
    )


def upsert_releases(
    deaths: DataFrame, revisions: DataFrame, table_path: str
) -> tuple[TableVersion, int]:
    """Upsert ``revisions`` and return the table version and the number of (location, date) keys they changed.

    Each version applies the latest revisions received so far to the raw deaths table, so changes to the raw
    table are picked up too. The write is skipped if the raw table is unchanged and no revision is newer.
    """
    version = get_latest_version(deaths.sparkSession, table_path)
    source_fingerprint = fingerprint(deaths)
    all_revisions = revisions.withColumn("_is_new", F.lit(True))
    if version:
        all_revisions = all_revisions.unionByName(
            version.rows.dropna(subset=["revision_id"]).withColumn(
                "_is_new", F.lit(False)
            )
        )
    latest, metrics = checkpoint_with_metrics(
        _get_latest_revisions(all_revisions, "_is_new"), new=F.count_if("_is_new")
    )
    if not version or version.source != source_fingerprint or metrics["new"]:
        version = commit_version(
            upsert_rows(
                _with_null_revision_columns(deaths),
                latest.drop("_is_new"),
                LOCATION_DATE_KEY,
            ),
            table_path,
            source_fingerprint,
            version,
        )
    return version, metrics["new"]


def open_working_copy(deaths: DataFrame, table_path: str) -> UpdatableTable:
    """Open the incremental deaths table for small revision batches, initialising it from ``deaths`` on first use.

    Raises ``InputChangedError`` if ``deaths`` has changed since the table was initialised.
    """
    spark = deaths.sparkSession
    source_fingerprint = fingerprint(deaths)
    table = UpdatableTable(spark, table_path, REVISED_DEATHS_SCHEMA, merge_releases)
    if not table.live_folders():
        files.write_text(spark, f"{table_path}/_source", source_fingerprint)
        # Sort by date to enable data skipping for reads of a narrow date range.
        table.initialise(
            _with_null_revision_columns(deaths.sortWithinPartitions("report_date"))
        )
    elif files.read_text(spark, f"{table_path}/_source") != source_fingerprint:
        raise InputChangedError(
            f"The deaths table has changed since it was copied to {table_path}; use a new output folder"
        )
    return table


def get_affected_days_and_rows(
    deaths: UpdatableTable, revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the dates affected by ``revisions`` and the table's rows for them, merging only those dates."""
    day = F.col("report_date")
    days = revisions.groupBy(day).agg(group_size_agg())
    days, metrics = checkpoint_with_metrics(
        days,
        first=F.min(day).cast("string"),
        last=F.max(day).cast("string"),
        size=size_stats_agg(days),
    )
    # The range filter is pushed down to the Parquet scan; the semi join drops unaffected dates within the range.
    in_range = day.between(
        *(F.lit(metrics[bound]).cast("timestamp_ntz") for bound in ("first", "last"))
    )
    affected_rows = deaths.read(
        lambda rows: skew_aware_join(
            rows.filter(in_range), days, ["report_date"], "semi", metrics["size"]
        )
    )
    return days.select(day), affected_rows
