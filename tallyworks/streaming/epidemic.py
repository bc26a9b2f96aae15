"""Streaming global daily totals, updated as past days are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.duplicates import keep_first
from tallyworks.plans.epidemic.cases import (
    filter_countries,
    new_case_sums,
    with_death_percent,
)
from tallyworks.plans.epidemic.loading import (
    open_working_copy,
    get_affected_days_and_rows,
)
from tallyworks.sources.results import ResultFolder
from tallyworks.sources.tables import read_checked_table
from tallyworks.sources.updatable import UpdatableTable
from tallyworks.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    stream_table,
)

_TOTALS_SCHEMA = "report_date timestamp_ntz, cases double, deaths bigint, revised_rows bigint, batch bigint"


def _aggregate_daily_totals(deaths: DataFrame) -> DataFrame:
    return (
        filter_countries(deaths)
        .groupBy("report_date")
        .agg(*new_case_sums(), F.count("revision_id").alias("revised_rows"))
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return keep_first(totals, ["report_date"], [F.desc("batch")])


def stream_revised_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new revisions into a stored copy of the deaths table and recompute totals for the affected days.

    Totals are recomputed because applying deltas would accumulate floating-point error and could not
    distinguish a zero sum from a null one.
    """
    results = ResultFolder(spark, output_dir)
    raw_deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    deaths = open_working_copy(raw_deaths, results.claim("streamed_deaths"))
    totals = UpdatableTable(
        spark, results.claim("revised_daily_totals"), _TOTALS_SCHEMA, _get_latest_totals
    )
    totals.initialise(
        _aggregate_daily_totals(deaths.read()).withColumn("batch", F.lit(0))
    )

    def apply_revisions(revisions: DataFrame, batch_id: int) -> None:
        deaths.apply(revisions, batch_id)
        affected_days, affected_rows = get_affected_days_and_rows(deaths, revisions)
        # A day with no remaining country rows gets null totals, which overwrite its previous totals.
        updated_totals = affected_days.join(
            _aggregate_daily_totals(affected_rows), "report_date", "left"
        )
        totals.apply(updated_totals.withColumn("batch", F.lit(batch_id)), batch_id)

    revisions = stream_table(spark, data_dir, "epidemic_revisions", files_per_batch)
    process_available_batches(
        revisions, results.claim("revised_daily_totals_progress"), apply_revisions
    )
    current_totals = with_death_percent(
        totals.read().filter(F.col("revised_rows").isNotNull())
    )
    return current_totals.select(
        "report_date", "cases", "deaths", "death_percent", "revised_rows"
    )
