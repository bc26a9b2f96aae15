"""Cleaning steps for the housing sales table, with previews of what each would change.

Addresses are filled before deduplication because duplicate sales often have a null address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.addresses import split_address
from tallyworks.functions.columns import recode
from tallyworks.functions.text import empty_to_null, split_at_first
from tallyworks.operators.duplicates import keep_first, find_duplicates
from tallyworks.operators.joins import fill_nulls_by_key, find_fill_candidates
from tallyworks.operators.linking import group_linked_records

SALE_KEY = (
    "parcel_id",
    "property_address",
    "sale_date",
    "sale_price",
    "legal_reference",
)
# Maps abbreviated sold_as_vacant values to their canonical form.
FLAG_SPELLINGS = {"Y": "Yes", "N": "No"}


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill null addresses with the minimum address for the same parcel and add a ``was_filled`` flag."""
    return fill_nulls_by_key(sales, "parcel_id", "property_address")


def address_candidates(sales: DataFrame) -> DataFrame:
    """For each sale with a null address, return candidate addresses from the same parcel and their counts."""
    addresses = sales.select("unique_id", "parcel_id", "property_address")
    candidates = find_fill_candidates(addresses, "parcel_id", "property_address")
    return candidates.select(
        "unique_id",
        "parcel_id",
        F.col("candidate").alias("candidate_address"),
        "sibling_count",
    )


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that deduplication drops, each with the id of the retained sale."""
    duplicates = find_duplicates(
        fill_addresses(sales).select("unique_id", *SALE_KEY), SALE_KEY, "unique_id"
    )
    return duplicates.select("unique_id", "kept_id", "row_num", *SALE_KEY)


def vacant_flag_counts(sales: DataFrame) -> DataFrame:
    """Count sales per ``sold_as_vacant`` value before and after normalisation. The null group has a count of 0."""
    flag = F.col("sold_as_vacant")
    flag_counts = sales.groupBy(flag).agg(F.count(flag).alias("flags"))
    stages = flag_counts.withColumns(
        {"before": flag, "after": recode(flag, FLAG_SPELLINGS)}
    )
    unpivoted = stages.unpivot("flags", ["before", "after"], "stage", "sold_as_vacant")
    return unpivoted.groupBy("stage", flag).agg(F.sum("flags").alias("flag_count"))


def clean_housing(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, keeping the lowest id, then cast dates, split addresses and normalise the flag to Yes/No."""
    deduplicated = keep_first(fill_addresses(sales), SALE_KEY, ["unique_id"])
    street, city = split_at_first("property_address", ",")
    owner_street, owner_city, owner_state = split_address("owner_address")
    return deduplicated.select(
        "unique_id",
        "parcel_id",
        F.col("sale_date").cast("date").alias("sale_day"),
        "sale_price",
        "legal_reference",
        recode("sold_as_vacant", FLAG_SPELLINGS).alias("sold_as_vacant"),
        street.alias("property_street"),
        city.alias("property_city"),
        owner_street.alias("owner_street"),
        owner_city.alias("owner_city"),
        owner_state.alias("owner_state"),
    )


def count_missing_addresses(
    sales: DataFrame, address_col: str = "property_address"
) -> DataFrame:
    """Return one row with the counts of total ``rows`` and of ``fillable`` and ``unfillable`` null addresses."""
    parcels = sales.groupBy("parcel_id").agg(
        F.count("*").alias("sales"), F.count(address_col).alias("addressed")
    )
    is_fillable = F.col("parcel_id").isNotNull() & (F.col("addressed") > 0)
    null_count = F.col("sales") - F.col("addressed")
    counts = {
        "rows": F.col("sales"),
        "fillable": F.when(is_fillable, null_count),
        "unfillable": F.when(~is_fillable, null_count),
    }
    return parcels.agg(
        *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    )


def find_remaining_duplicates(cleaned: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the duplicate sale keys in the cleaned table, using the full timestamps from the raw table."""
    timestamped = cleaned.join(sales.select("unique_id", "sale_date"), "unique_id")
    non_address_keys = (name for name in SALE_KEY if name != "property_address")
    return (
        timestamped.groupBy("property_street", "property_city", *non_address_keys)
        .count()
        .filter("count > 1")
    )


def property_groups(sales: DataFrame) -> DataFrame:
    """Group sales into connected components by shared parcel or address, ignoring empty strings."""
    link_cols = ("parcel_id", "property_address")
    return group_linked_records(
        sales.withColumns({name: empty_to_null(name) for name in link_cols}),
        "unique_id",
        link_cols,
    )
