"""Epidemic jobs that write their results to storage. Each can be rerun against the same output directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import union_all
from tallyworks.plans.epidemic import cases, doses, loading, panel, regions
from tallyworks.sources.results import (
    ResultFolder,
    VerificationError,
    count_rows_per_table,
    run_concurrently,
)
from tallyworks.sources.tables import read_checked_table

STAGING_TABLE = "staged_vaccinations"
_STAGED_NUMERIC_COLUMNS = ("population", "new_vaccinations", "total_vaccinations")


def epidemic_exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per exploratory epidemic query and return their row counts."""
    deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    vaccinations = read_checked_table(spark, data_dir, "epidemic_vaccinations")
    queries = {
        "peak_mortality": partial(cases.peak_mortality, deaths),
        "latest_mortality": partial(cases.latest_mortality, deaths),
        "continent_codes": partial(cases.continent_codes, deaths),
        "peer_mortality": partial(cases.peer_mortality, deaths),
        "infection_ranking": partial(cases.infection_ranking, deaths),
        "death_count_text_vs_numeric": partial(
            cases.death_count_text_vs_numeric, deaths
        ),
        "country_list": partial(cases.country_list, deaths),
        "country_death_ranking": partial(cases.country_death_ranking, deaths),
        "deaths_per_population": partial(cases.deaths_per_population, deaths),
        "daily_totals": partial(cases.daily_totals, deaths),
        "population_vaccinations": partial(
            doses.population_vaccinations, deaths, vaccinations
        ),
        "first_vaccination": partial(doses.first_vaccination, vaccinations),
        "total_vaccinations": partial(doses.total_vaccinations, deaths, vaccinations),
        "vaccinated_percent": partial(doses.vaccinated_percent, deaths, vaccinations),
    }
    return count_rows_per_table(ResultFolder(spark, output_dir).store_all(queries))


def epidemic_dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four dashboard feeds as CSV directories and return the rows read back, labelled by feed."""
    deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    result_store = ResultFolder(spark, output_dir)
    infection_renames = {"infection_count": "cases", "infected_percent": "percentage"}
    feeds = {
        "global": cases.global_summary(deaths).withColumnRenamed(
            "death_percent", "percentage"
        ),
        "continents": cases.continent_death_counts(deaths).withColumnRenamed(
            "death_count", "deaths"
        ),
        "locations": cases.infection_by_location(deaths).withColumnsRenamed(
            infection_renames
        ),
        "timeline": cases.infection_timeline(deaths).withColumnsRenamed(
            infection_renames
        ),
    }
    exports = {
        name: partial(result_store.export, name, feed) for name, feed in feeds.items()
    }
    rows = union_all(
        feed.withColumn("feed", F.lit(name))
        for name, feed in run_concurrently(spark, exports).items()
    )
    # Location names are never null, so an empty CSV field in that column represents an empty string.
    location = F.when(F.col("feed") != "global", F.coalesce("location_name", F.lit("")))
    return rows.select(
        "feed",
        location.alias("location_name"),
        "population",
        "report_date",
        "cases",
        "deaths",
        "percentage",
    )


def vaccinated_percent_staged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = doses.CAMPAIGN_START,
) -> DataFrame:
    """Replace the catalog table ``staged_vaccinations`` and derive doses per hundred people from it."""
    rolling = doses.rolling_vaccinations(
        read_checked_table(spark, data_dir, "epidemic_deaths"),
        read_checked_table(spark, data_dir, "epidemic_vaccinations"),
        start,
    )
    typed = rolling.withColumns(
        {
            name: F.col(name).try_cast("decimal(18,0)")
            for name in _STAGED_NUMERIC_COLUMNS
        }
    )
    table_path = ResultFolder(spark, output_dir).claim(STAGING_TABLE)
    typed.write.saveAsTable(
        STAGING_TABLE, format="parquet", mode="overwrite", path=table_path
    )
    return doses.with_vaccinated_percent(spark.table(STAGING_TABLE))


def epidemic_release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert released revisions into a stored copy of the deaths table and return the stored rows."""
    deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    revisions = read_checked_table(spark, data_dir, "epidemic_revisions")
    result_store = ResultFolder(spark, output_dir)
    version, days_changed = loading.upsert_releases(
        deaths, revisions, result_store.claim("revised_deaths")
    )
    result_store.report(
        "upsert_report", {"days_changed": days_changed, "table": version.folder}
    )
    return version.rows.drop("released_at")


def clean_epidemic_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a typed panel of deaths and vaccinations, quarantining rows with no resolvable ISO code."""
    deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    vaccinations = read_checked_table(spark, data_dir, "epidemic_vaccinations")
    result_store = ResultFolder(spark, output_dir)
    cleaned, rejected = panel.clean_panel(deaths, vaccinations)
    tables = result_store.store_all(
        {"epidemic_panel": lambda: cleaned, "rows_without_code": lambda: rejected}
    )
    merged = tables["epidemic_panel"].agg(
        *(F.zeroifnull(F.sum(name)) for name in ("death_rows", "vaccination_rows"))
    )
    quarantined = tables["rows_without_code"].agg(
        F.count_if("from_deaths"), F.count_if(~F.col("from_deaths"))
    )
    counts = run_concurrently(
        spark,
        {
            "read": lambda: (deaths.count(), vaccinations.count()),
            "merged": merged.first,
            "set_aside": quarantined.first,
        },
    )
    if any(
        n_read != n_merged + n_quarantined
        for n_read, n_merged, n_quarantined in zip(*counts.values())
    ):
        raise VerificationError(
            f"The deaths and vaccinations rows don't add up: {counts}"
        )
    result_store.report(
        "panel_report",
        {
            metric: dict(zip(("deaths", "vaccinations"), values))
            for metric, values in counts.items()
        },
    )
    return tables["epidemic_panel"]


def epidemic_region_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "default",
    continent: str = cases.DEFAULT_CONTINENT,
    codes: Sequence[str] | None = cases.PEER_ISO_CODES,
    before: str = doses.EARLY_DOSE_CUTOFF,
    start: str = doses.CAMPAIGN_START,
) -> DataFrame:
    """Write the four regional query results under ``run_name`` and return one profile row per country.

    If ``codes`` is ``None``, all countries in the continent are used as peers.
    """
    deaths = read_checked_table(spark, data_dir, "epidemic_deaths")
    vaccinations = read_checked_table(spark, data_dir, "epidemic_vaccinations")
    if codes is None:
        peer_query = partial(regions.continent_mortality, deaths, continent)
    else:
        peer_query = partial(cases.peer_mortality, deaths, codes)
    queries = {
        "continent_codes": partial(cases.continent_codes, deaths, continent),
        "peer_mortality": peer_query,
        "first_vaccination": partial(doses.first_vaccination, vaccinations, before),
        "vaccinated_percent": partial(
            doses.vaccinated_percent, deaths, vaccinations, start
        ),
    }
    tables = ResultFolder(
        spark, ResultFolder(spark, output_dir).path(run_name)
    ).store_all(queries)
    return regions.build_country_profiles(tables).select(
        F.lit(run_name).alias("run_name"), "*"
    )


def epidemic_regional_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``epidemic_region_profile`` for the default region and Europe, and union the results."""
    run_profile = partial(
        epidemic_region_profile,
        spark,
        data_dir,
        ResultFolder(spark, output_dir).location,
    )
    runs = {
        name: partial(run_profile, name, **config)
        for name, config in regions.REGION_RUN_CONFIGS.items()
    }
    return union_all(run_concurrently(spark, runs).values())
