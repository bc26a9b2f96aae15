"""Vaccination metrics, combined with population data from the deaths table.

The tables are joined on location and date. This key is not unique in either table, so duplicates fan out the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import bigint_sum, percent, signed_count, decimal_sum
from tallyworks.operators.groups import split_by_size
from tallyworks.operators.joins import filter_to_latest_date
from tallyworks.operators.ordering import cumulative_window, with_rank
from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    skew_aware_join,
    tiled_join,
)
from tallyworks.plans.epidemic.cases import LOCATION_DATE_KEY, filter_countries
from tallyworks.workspace import checkpoint

# The date of the first reported dose, and the exclusive end of the campaign's first calendar year.
CAMPAIGN_START = "2020-12-09"
EARLY_DOSE_CUTOFF = "2021-01-01"

# A location-date key with up to this many rows across both tables is collected into a single array.
_MAX_SMALL_GROUP_ROWS = 32
_JOINED_COLUMNS = ("continent", *LOCATION_DATE_KEY, "population", "new_vaccinations")


def _timestamp_literal(iso_date: str) -> Column:
    return F.lit(iso_date).cast("timestamp_ntz")


def _parse_doses(vaccinations: DataFrame) -> DataFrame:
    return vaccinations.select(
        *LOCATION_DATE_KEY, signed_count("new_vaccinations").alias("new_vaccinations")
    )


def _sum_joined_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Sum the joined ``doses`` per country and date without materializing the join.

    Each vaccination row matches every deaths row with the same key, so the sum is a product of two aggregates.
    """
    reports = filter_countries(deaths).select(
        *LOCATION_DATE_KEY, F.lit(1).alias("report")
    )
    combined = reports.unionByName(_parse_doses(vaccinations), allowMissingColumns=True)
    daily = combined.groupBy(*LOCATION_DATE_KEY).agg(
        F.count("report").alias("reports"),
        decimal_sum("new_vaccinations").alias("doses"),
    )
    return daily.filter("reports > 0").select(
        *LOCATION_DATE_KEY, (F.col("reports") * F.col("doses")).alias("doses")
    )


def _join_deaths_and_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join deaths to vaccinations on country and date, adding each country's running ``total_vaccinations``.

    Both tables are scanned once and shuffled together into one row per key. The source rows pass through the
    window as arrays, so each window partition holds one row per report date. Only heavily duplicated keys
    require an actual join.
    """
    reports = filter_countries(deaths).select(
        *LOCATION_DATE_KEY, "continent", "population"
    )
    combined = reports.unionByName(_parse_doses(vaccinations), allowMissingColumns=True)
    small_groups, large_groups = split_by_size(
        combined, LOCATION_DATE_KEY, "continent", _MAX_SMALL_GROUP_ROWS, min_rows=2
    )

    join_sides = {
        "reports": F.filter("rows", lambda row: row["continent"].isNotNull()),
        "counts": F.filter("rows", lambda row: row["continent"].isNull())[
            "new_vaccinations"
        ],
    }
    dose_sum = F.aggregate(
        "counts",
        F.lit(None).cast("decimal(38,0)"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )
    with_reports = small_groups.withColumns(join_sides).filter(F.size("reports") > 0)
    daily = with_reports.select(
        *LOCATION_DATE_KEY, *join_sides, (F.size("reports") * dose_sum).alias("doses")
    )
    if large_groups is not None:
        large_groups = checkpoint(
            large_groups.withColumn("_id", F.monotonically_increasing_id())
        )
        num_reports = F.count("continent")
        doses = (num_reports * decimal_sum("new_vaccinations")).alias("doses")
        hot_key_stats = checkpoint(
            large_groups.groupBy(*LOCATION_DATE_KEY).agg(
                num_reports.alias("left_rows"), doses, group_size_agg()
            )
        )
        daily = daily.unionByName(
            hot_key_stats.filter("left_rows > 0"), allowMissingColumns=True
        )

    daily = daily.withColumn(
        "total_vaccinations",
        F.sum("doses").over(cumulative_window(["location_name"], "report_date")),
    )
    small_joined = daily.select("*", F.explode("reports").alias("report")).select(
        *LOCATION_DATE_KEY,
        "report.continent",
        "report.population",
        "total_vaccinations",
        F.explode("counts").alias("new_vaccinations"),
    )
    if large_groups is None:
        return small_joined

    running_totals = daily.filter(F.isnotnull(GROUP_SIZE_COLUMN)).select(
        *LOCATION_DATE_KEY, "total_vaccinations", GROUP_SIZE_COLUMN
    )
    left = skew_aware_join(
        filter_countries(large_groups).drop("new_vaccinations"),
        running_totals,
        LOCATION_DATE_KEY,
        salt_by="_id",
    )
    right = large_groups.filter(F.isnull("continent")).drop("continent", "population")
    key_counts = hot_key_stats.select(
        *LOCATION_DATE_KEY,
        "left_rows",
        (F.col(GROUP_SIZE_COLUMN) - F.col("left_rows")).alias("right_rows"),
    )
    return small_joined.unionByName(
        tiled_join(left, right, key_counts, "_id", "_id").drop("_id")
    )


def population_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return each country's population and new doses for the dates present in both tables."""
    return _join_deaths_and_doses(deaths, vaccinations).select(*_JOINED_COLUMNS)


def total_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return a single row with the total doses in ``population_vaccinations``, as a bigint."""
    return _sum_joined_doses(deaths, vaccinations).agg(
        bigint_sum("doses").alias("total_doses")
    )


def first_vaccination(
    vaccinations: DataFrame, before: str = EARLY_DOSE_CUTOFF
) -> DataFrame:
    """Rank the countries that reported a dose count prior to ``before`` by the date of their first such report."""
    early_doses = _parse_doses(filter_countries(vaccinations)).filter(
        F.col("report_date") < _timestamp_literal(before)
    )
    non_null_doses = early_doses.filter(F.col("new_vaccinations").isNotNull())
    first_dates = non_null_doses.groupBy("location_name").agg(
        F.min("report_date").alias("first_date")
    )
    return with_rank(first_dates, "first_date", descending=False)


def rolling_vaccinations(
    deaths: DataFrame, vaccinations: DataFrame, start: str = CAMPAIGN_START
) -> DataFrame:
    """Return ``population_vaccinations`` from ``start`` onwards, with each country's running total since then."""
    in_period = F.col("report_date") >= _timestamp_literal(start)
    joined = _join_deaths_and_doses(
        deaths.filter(in_period), vaccinations.filter(in_period)
    )
    return joined.select(*_JOINED_COLUMNS, F.col("total_vaccinations").cast("bigint"))


def with_vaccinated_percent(running_totals: DataFrame) -> DataFrame:
    """Add cumulative doses as a percentage of population, which can exceed 100 because of repeat doses."""
    return running_totals.withColumn(
        "vaccinated_percent", percent("total_vaccinations", "population")
    )


def vaccinated_percent(
    deaths: DataFrame, vaccinations: DataFrame, start: str = CAMPAIGN_START
) -> DataFrame:
    """Return each country's running total of doses, both as a count and as a percentage of population."""
    return with_vaccinated_percent(rolling_vaccinations(deaths, vaccinations, start))


def daily_doses(
    deaths: DataFrame, vaccinations: DataFrame, start: str = CAMPAIGN_START
) -> DataFrame:
    """Sum doses across all countries for each date from ``start`` to the latest date in the deaths table."""
    period_doses = filter_to_latest_date(
        _parse_doses(filter_countries(vaccinations)),
        "report_date",
        _timestamp_literal(start),
        deaths,
    )
    return period_doses.groupBy("report_date").agg(
        bigint_sum("new_vaccinations").alias("doses"),
        F.count("new_vaccinations").alias("report_count"),
    )
