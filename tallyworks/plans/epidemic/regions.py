"""Combine epidemic query results into country profiles for a region."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import get_latest_snapshot
from tallyworks.operators.ordering import with_rank
from tallyworks.plans.epidemic import cases

# Parameter overrides for each region in the recurring report.
REGION_RUN_CONFIGS = {
    "default": {},
    "europe": {
        "continent": "Europe",
        "codes": None,
        "before": "2021-03-01",
        "start": "2021-07-01",
    },
}


def continent_mortality(deaths: DataFrame, continent: str) -> DataFrame:
    """Compute ``peer_mortality`` using all of a continent's ISO codes as peers."""
    peers = get_latest_snapshot(deaths, "report_date").join(
        cases.continent_codes(deaths, continent), "iso_code", "semi"
    )
    return with_rank(
        cases.daily_mortality(peers), "mortality_percent", descending=False
    )


def build_country_profiles(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the mortality rate, first dose date and latest dose totals for each country in ``continent_codes``."""
    mortality = F.max("mortality_percent").alias("mortality_percent")
    latest_dose_aggs = (
        F.max(F.struct("report_date", name))[name].alias(name)
        for name in ("total_vaccinations", "vaccinated_percent")
    )
    return (
        results["continent_codes"]
        .select("location_name")
        .distinct()
        .join(
            results["peer_mortality"].groupBy("location_name").agg(mortality),
            "location_name",
            "left",
        )
        .join(results["first_vaccination"].drop("rank_no"), "location_name", "left")
        .join(
            results["vaccinated_percent"]
            .groupBy("location_name")
            .agg(*latest_dose_aggs),
            "location_name",
            "left",
        )
    )
