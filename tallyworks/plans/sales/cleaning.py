"""Parse raw order rows of six string fields into typed sales lines and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import addresses
from tallyworks.functions.columns import all_of, prevent_inlining
from tallyworks.functions.text import empty_to_null, full_match
from tallyworks.functions.times import parse_month_first_time
from tallyworks.operators.duplicates import first_copies
from tallyworks.operators.skew import GROUP_SIZE_COLUMN, skew_aware_join

# Maps each order field to its CSV header name.
FIELD_TITLES = {
    "order_id": "Order ID",
    "product": "Product",
    "quantity_ordered": "Quantity Ordered",
    "price_each": "Price Each",
    "order_date": "Order Date",
    "purchase_address": "Purchase Address",
}
ORDER_FIELDS = tuple(FIELD_TITLES)
# Prefix of the date field that identifies a header row embedded in the data.
HEADER_PREFIX = "Or"
# Maps each rejection reason to a numeric field and the regex it must match.
NUMBER_FORMATS = {
    "bad_order_id": ("order_id", "[0-9]{1,18}"),
    "bad_quantity": ("quantity_ordered", "[0-9]{1,6}"),
    "bad_price": ("price_each", r"[0-9]{1,10}(?:\.[0-9]{1,2})?"),
}


def empty_strings_to_null(raw: DataFrame) -> DataFrame:
    """Convert empty order fields to null, since CSV does not distinguish the two."""
    return raw.withColumns({name: empty_to_null(name) for name in ORDER_FIELDS})


def valid_order_time() -> Column:
    """Return the parsed order timestamp, or null if the date or any numeric field is invalid."""
    has_valid_numbers = all_of(
        full_match(field, pattern) for field, pattern in NUMBER_FORMATS.values()
    )
    return F.when(has_valid_numbers, parse_month_first_time("order_date"))


def typed_lines(rows: DataFrame, *keep: str) -> DataFrame:
    """Filter to rows with a valid date and numeric fields, cast them and derive amount, time and city columns.

    Blank and header rows always fail validation. The passthrough columns in ``keep`` come first.
    """
    valid_df = rows.withColumn(
        "ordered_at", prevent_inlining(valid_order_time())
    ).dropna(subset=["ordered_at"])
    # Spark may evaluate a downstream filter before the validation filter, so these casts must not raise.
    quantity = F.col("quantity_ordered").try_cast("int")
    price = F.col("price_each").try_cast("decimal(12,2)")
    return valid_df.select(
        *keep,
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "product",
        quantity.alias("quantity_ordered"),
        price.alias("price_each"),
        (quantity * price).try_cast("decimal(18,2)").alias("amount"),
        "ordered_at",
        F.month("ordered_at").alias("order_month"),
        F.hour("ordered_at").alias("order_hour"),
        F.minute("ordered_at").alias("order_minute"),
        "purchase_address",
        addresses.city("purchase_address").alias("city"),
        addresses.city_state("purchase_address").alias("city_state"),
    )


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate all rows, valid or not, on the six order fields and return those fields with the first ``line_id``."""
    return first_copies(empty_strings_to_null(raw), ORDER_FIELDS, "line_id").drop(
        "copies"
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return valid, typed sales lines, keeping the first occurrence of each duplicate."""
    return typed_lines(deduplicate_lines(raw), "line_id")


def rejected_rows(raw: DataFrame, firsts: DataFrame) -> DataFrame:
    """Return every row that ``clean_sales`` drops, unchanged, with the first matching rejection ``reason``.

    Duplicates are found by an anti join on ``line_id`` against ``firsts``, the output of ``deduplicate_lines``,
    which avoids comparing their fields again.
    """
    duplicate_ids_df = raw.select("line_id").join(firsts, "line_id", "left_anti")
    flagged_df = skew_aware_join(
        raw,
        duplicate_ids_df.withColumns(
            {"_is_copy": F.lit(True), GROUP_SIZE_COLUMN: F.lit(1)}
        ),
        ["line_id"],
        "left",
    )
    reason = (
        F.when(F.coalesce(*map(empty_to_null, ORDER_FIELDS)).isNull(), "blank")
        .when(F.col("order_date").startswith(HEADER_PREFIX), "header")
        .when(F.col("_is_copy"), "duplicate")
    )
    for reason_code, (field, pattern) in NUMBER_FORMATS.items():
        reason = reason.when(
            F.col(field).isNull() | ~full_match(field, pattern), reason_code
        )
    reason = reason.when(parse_month_first_time("order_date").isNull(), "bad_date")
    rejected_df = flagged_df.withColumn("reason", prevent_inlining(reason)).dropna(
        subset=["reason"]
    )
    return rejected_df.select("line_id", "source_file", "reason", *ORDER_FIELDS)
