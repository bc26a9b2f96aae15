"""Epidemic queries over the raw tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.epidemic import cases, doses, loading
from tallyworks.sources.tables import read_table

CONTINENT_CODES_VIEW = "continent_codes"


def _read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemic_deaths")


def _read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epidemic_vaccinations")


def peak_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak mortality rate for each location."""
    return cases.peak_mortality(_read_deaths(spark, data_dir))


def latest_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mortality rates on the latest report date."""
    return cases.latest_mortality(_read_deaths(spark, data_dir))


def continent_codes(
    spark: SparkSession, data_dir: str, continent: str = cases.DEFAULT_CONTINENT
) -> DataFrame:
    """Return a continent's ISO country codes and register them as the temp view ``continent_codes``."""
    cases.continent_codes(
        _read_deaths(spark, data_dir), continent
    ).createOrReplaceTempView(CONTINENT_CODES_VIEW)
    return spark.table(CONTINENT_CODES_VIEW)


def peer_mortality(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = cases.PEER_ISO_CODES
) -> DataFrame:
    """Rank peer countries by mortality rate on the latest report date, lowest first."""
    return cases.peer_mortality(_read_deaths(spark, data_dir), codes)


def infection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the percentage of the population infected, highest first."""
    return cases.infection_ranking(_read_deaths(spark, data_dir))


def infection_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's peak case count and infection rate, unranked, for a choropleth map."""
    return cases.infection_by_location(_read_deaths(spark, data_dir))


def infection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative case count and infection rate per location and date."""
    return cases.infection_timeline(_read_deaths(spark, data_dir))


def death_count_text_vs_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's lexicographic and numeric maximum death count and flag mismatches."""
    return cases.death_count_text_vs_numeric(_read_deaths(spark, data_dir))


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries, excluding roll-up locations."""
    return cases.country_list(_read_deaths(spark, data_dir))


def country_death_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by total deaths, highest first."""
    return cases.country_death_ranking(_read_deaths(spark, data_dir))


def deaths_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by deaths as a percentage of population, highest first."""
    return cases.deaths_per_population(_read_deaths(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases and deaths summed across all countries."""
    return cases.daily_totals(_read_deaths(spark, data_dir))


def global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global case and death totals."""
    return cases.global_summary(_read_deaths(spark, data_dir))


def continent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by total deaths, highest first."""
    return cases.continent_deaths(_read_deaths(spark, data_dir))


def population_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population and doses administered per country and date."""
    return doses.population_vaccinations(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir)
    )


def first_vaccination(
    spark: SparkSession, data_dir: str, before: str = doses.EARLY_DOSE_CUTOFF
) -> DataFrame:
    """Rank countries by first vaccination date, keeping those before the cutoff (by default, the start of 2021)."""
    return doses.first_vaccination(_read_vaccinations(spark, data_dir), before)


def total_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of doses administered."""
    return doses.total_vaccinations(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir)
    )


def daily_doses(
    spark: SparkSession, data_dir: str, start: str = doses.CAMPAIGN_START
) -> DataFrame:
    """Return daily doses summed across all countries, from ``start`` to the latest date with case data."""
    return doses.daily_doses(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir), start
    )


def rolling_vaccinations(
    spark: SparkSession, data_dir: str, start: str = doses.CAMPAIGN_START
) -> DataFrame:
    """Return each country's running total of doses for each day of the campaign."""
    return doses.rolling_vaccinations(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir), start
    )


def vaccinated_percent(
    spark: SparkSession, data_dir: str, start: str = doses.CAMPAIGN_START
) -> DataFrame:
    """Return each country's cumulative doses per hundred people for each day of the campaign."""
    return doses.vaccinated_percent(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir), start
    )


def epidemic_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (location, date) keys that are duplicated, missing from one table or have unparseable counts."""
    return loading.find_load_issues(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir)
    )
