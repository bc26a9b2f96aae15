"""Mortality, infection and death metrics from the deaths table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import bigint_sum, percent, signed_count
from tallyworks.operators.joins import get_latest_snapshot
from tallyworks.operators.ordering import with_rank

LOCATION_DATE_KEY = ("location_name", "report_date")

# Default continent and neighbouring countries for the exploratory queries.
DEFAULT_CONTINENT = "Asia"
PEER_ISO_CODES = ("IDN", "SGP", "MYS")

# Aggregate locations in the source data that are not continents.
OTHER_AGGREGATE_LOCATIONS = ("World", "European Union", "International")
INCOME_BAND_SUFFIX = "income"


def filter_countries(df: DataFrame) -> DataFrame:
    """Return country-level rows, excluding aggregate locations."""
    return df.filter(F.col("continent").isNotNull())


def _mortality_percent() -> Column:
    return percent(signed_count("total_deaths"), "total_cases")


def _max_total_deaths() -> Column:
    return F.max(signed_count("total_deaths"))


def peak_mortality(deaths: DataFrame) -> DataFrame:
    """Return each location's peak ratio of cumulative deaths to cumulative cases, as a percentage."""
    return deaths.groupBy("location_name").agg(
        F.max(_mortality_percent()).alias("mortality_percent")
    )


def daily_mortality(deaths: DataFrame) -> DataFrame:
    """Return cumulative deaths as a percentage of cumulative cases for each row."""
    return deaths.select(
        *LOCATION_DATE_KEY, _mortality_percent().alias("mortality_percent")
    )


def latest_mortality(
    deaths: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return mortality for the locations reporting on the table's latest date, optionally filtered by ISO code."""
    latest = get_latest_snapshot(deaths, "report_date")
    if codes is not None:
        latest = latest.filter(F.col("iso_code").isin(*codes))
    return daily_mortality(latest)


def peer_mortality(
    deaths: DataFrame, codes: Sequence[str] = PEER_ISO_CODES
) -> DataFrame:
    """Rank the given countries by latest mortality, in ascending order."""
    return with_rank(
        latest_mortality(deaths, codes), "mortality_percent", descending=False
    )


def continent_codes(deaths: DataFrame, continent: str = DEFAULT_CONTINENT) -> DataFrame:
    """Return the distinct ISO codes and names of the countries in ``continent``."""
    return (
        deaths.filter(F.col("continent") == continent)
        .select("iso_code", "location_name")
        .distinct()
    )


def country_list(deaths: DataFrame) -> DataFrame:
    """Return the distinct country names."""
    return filter_countries(deaths).select("location_name").distinct()


def _aggregate_infections(deaths: DataFrame, *by: str) -> DataFrame:
    return deaths.groupBy("location_name", "population", *by).agg(
        F.max("total_cases").alias("infection_count"),
        F.max(percent("total_cases", "population")).alias("infected_percent"),
    )


def infection_by_location(deaths: DataFrame) -> DataFrame:
    """Return the maximum case count and percentage infected per location and reported population."""
    return _aggregate_infections(deaths)


def infection_timeline(deaths: DataFrame) -> DataFrame:
    """Return the case count and percentage infected per location, reported population and date."""
    return _aggregate_infections(deaths, "report_date")


def infection_ranking(deaths: DataFrame) -> DataFrame:
    """Rank locations by the maximum percentage of their population infected."""
    return with_rank(infection_by_location(deaths), "infected_percent")


def death_count_text_vs_numeric(deaths: DataFrame) -> DataFrame:
    """Compare each location's lexicographic maximum death count, where '99' > '1000', with the numeric maximum."""
    max_deaths = deaths.groupBy("location_name").agg(
        F.max("total_deaths").alias("text_max"),
        _max_total_deaths().alias("numeric_max"),
    )
    return max_deaths.withColumn(
        "differs", ~signed_count("text_max").eqNullSafe(F.col("numeric_max"))
    )


def country_death_ranking(deaths: DataFrame) -> DataFrame:
    """Rank countries by maximum cumulative death count."""
    max_deaths = (
        filter_countries(deaths)
        .groupBy("location_name")
        .agg(_max_total_deaths().alias("death_count"))
    )
    return with_rank(max_deaths, "death_count")


def deaths_per_population(deaths: DataFrame) -> DataFrame:
    """Rank countries by maximum cumulative death count as a percentage of population."""
    max_deaths = (
        filter_countries(deaths)
        .groupBy("location_name", "population")
        .agg(_max_total_deaths().alias("death_count"))
    )
    return with_rank(
        max_deaths.withColumn("death_percent", percent("death_count", "population")),
        "death_percent",
    )


def new_case_sums() -> list[Column]:
    """Return the ``cases`` and ``deaths`` sum expressions, which include negative corrections."""
    return [
        F.sum("new_cases").alias("cases"),
        bigint_sum(signed_count("new_deaths")).alias("deaths"),
    ]


def with_death_percent(totals: DataFrame) -> DataFrame:
    """Add deaths as a percentage of cases: a ratio of the sums, not a mean of ratios."""
    return totals.withColumn("death_percent", percent("deaths", "cases"))


def daily_totals(deaths: DataFrame) -> DataFrame:
    """Sum new cases and deaths across all countries for each date."""
    return with_death_percent(
        filter_countries(deaths).groupBy("report_date").agg(*new_case_sums())
    )


def global_summary(deaths: DataFrame) -> DataFrame:
    """Return a single row with total cases and deaths across all countries and dates."""
    return with_death_percent(filter_countries(deaths).agg(*new_case_sums()))


def continent_death_counts(deaths: DataFrame) -> DataFrame:
    """Return total deaths per continent, using the source's continent-level aggregate rows."""
    location = F.col("location_name")
    is_continent = (
        F.col("continent").isNull()
        & ~location.isin(*OTHER_AGGREGATE_LOCATIONS)
        & ~location.endswith(INCOME_BAND_SUFFIX)
    )
    return (
        deaths.filter(is_continent)
        .groupBy(location)
        .agg(bigint_sum(signed_count("new_deaths")).alias("death_count"))
    )


def continent_deaths(deaths: DataFrame) -> DataFrame:
    """Rank continents by total deaths."""
    return with_rank(continent_death_counts(deaths), "death_count")
