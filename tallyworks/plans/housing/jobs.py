"""Housing sales jobs that write their results to storage. The raw table is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.housing import cleaning
from tallyworks.sources.results import ResultFolder, VerificationError, run_concurrently
from tallyworks.sources.tables import read_checked_table
from tallyworks.sources.versions import commit_version, fingerprint, get_latest_version


def clean_housing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and validate the cleaned housing sales, report what changed and return the stored table."""
    sales = read_checked_table(spark, data_dir, "housing_sales")
    result_store = ResultFolder(spark, output_dir)
    cleaned = result_store.store("clean_housing", cleaning.clean_housing(sales))
    metrics = run_concurrently(
        spark,
        {
            "before": cleaning.count_missing_addresses(sales).first,
            "after": cleaning.count_missing_addresses(cleaned, "property_street").first,
            "short flags": cleaned.filter(
                F.col("sold_as_vacant").isin(*cleaning.FLAG_SPELLINGS)
            ).count,
            "duplicates": cleaning.find_remaining_duplicates(cleaned, sales).count,
        },
    )
    before = metrics.pop("before")
    after = metrics.pop("after")
    violations = {**metrics, "fillable addresses": after.fillable}
    if any(violations.values()):
        raise VerificationError(f"The cleaned house sales still hold {violations}")
    result_store.report(
        "clean_housing_report",
        {
            "rows_read": before.rows,
            "addresses_filled": before.fillable,
            "addresses_still_null": before.unfillable,
            "duplicates_removed": before.rows - after.rows,
            "rows_kept": after.rows,
        },
    )
    return cleaned


def housing_fill_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill null addresses in a stored copy of the housing sales, rebuilding it only if the source has changed."""
    sales = read_checked_table(spark, data_dir, "housing_sales")
    result_store = ResultFolder(spark, output_dir)
    table_path = result_store.claim("working_sales")
    source_fingerprint = fingerprint(sales)
    version = get_latest_version(spark, table_path)
    needs_rebuild = not version or version.source != source_fingerprint
    if needs_rebuild:
        version = commit_version(
            cleaning.fill_addresses(sales), table_path, source_fingerprint, version
        )
    counts = version.rows.agg(
        F.count_if(F.col("was_filled") & needs_rebuild).alias("rows_changed"),
        F.count_if(F.isnull("property_address")).alias("addresses_still_null"),
    )
    result_store.report("fill_addresses_report", counts.first().asDict())
    return version.rows.select(
        "unique_id", "parcel_id", "property_address", "was_filled"
    )
