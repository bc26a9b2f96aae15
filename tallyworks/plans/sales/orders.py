"""Market basket analysis on cleaned sales lines. An order consists of all lines with the same ``order_id``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.baskets import attach_group_concat, ordered_concat
from tallyworks.operators.combinations import count_combinations, top_combinations
from tallyworks.operators.itemsets import frequent_itemsets

TOP_COMBINATION_COUNT = 10
MIN_SUPPORT_COUNT = 3
MIN_SUPPORT_RATIO = Fraction(1, 10_000)

_BASKET_COLUMNS = {"basket": "order_id", "item": "product", "order": "line_id"}


def multi_item_orders(sales: DataFrame) -> DataFrame:
    """Concatenate the products of each multi-line order into one string, in line order."""
    return ordered_concat(sales, **_BASKET_COLUMNS, min_lines=2).withColumnRenamed(
        "item_list", "product_combo"
    )


def multi_item_order_lines(sales: DataFrame) -> DataFrame:
    """Return the lines of multi-line orders, each with its order's product list."""
    lines_df = sales.select("line_id", "order_id", "product", "quantity_ordered")
    return attach_group_concat(
        lines_df, **_BASKET_COLUMNS, min_lines=2
    ).withColumnRenamed("item_list", "product_combo")


def product_pair_counts(sales: DataFrame) -> DataFrame:
    """Count co-occurrences of each product pair within an order, preserving line order."""
    return count_combinations(sales, **_BASKET_COLUMNS, size=2)


def top_product_pairs(sales: DataFrame, k: int = TOP_COMBINATION_COUNT) -> DataFrame:
    """Return the ``k`` most frequent product pairs within orders, preserving line order."""
    return top_combinations(sales, **_BASKET_COLUMNS, size=2, k=k)


def top_product_triples(sales: DataFrame, k: int = TOP_COMBINATION_COUNT) -> DataFrame:
    """Return the ``k`` most frequent product triples within orders, preserving line order."""
    return top_combinations(sales, **_BASKET_COLUMNS, size=3, k=k)


def frequent_product_sets(
    sales: DataFrame,
    min_support_count: int = MIN_SUPPORT_COUNT,
    min_support_ratio: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Return product itemsets of any size that meet the minimum support, ignoring line order."""
    return frequent_itemsets(
        sales, "order_id", "product", min_support_count, min_support_ratio
    ).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("basket_count").alias("order_count"),
        "support",
        "lift",
    )


def pair_increments(baskets: DataFrame) -> DataFrame:
    """Emit pair count increments for the products first added to each basket in ``this_batch``.

    Each new product is paired with the new products after it and with all existing products.
    ``arrivals`` lists a basket's products with their ``batch_time``. That timestamp is used only as a batch ID, so
    results are unaffected if the clock moves backwards after a restart.
    """
    existing_products = F.filter(
        "arrivals", lambda arrival: arrival["batch_time"] != F.col("this_batch")
    )["product"]
    with_existing_df = baskets.withColumn("older", F.array_distinct(existing_products))
    with_new_df = with_existing_df.select(
        "older", F.array_except("arrivals.product", "older").alias("new")
    )
    exploded_df = with_new_df.select("*", F.posexplode("new").alias("place", "product"))
    paired_products = F.concat(
        F.slice("new", F.col("place") + 2, F.size("new")), "older"
    )
    return exploded_df.withColumn("partner", F.explode(paired_products)).select(
        F.least("product", "partner").alias("product_1"),
        F.greatest("product", "partner").alias("product_2"),
        F.lit(1).alias("order_count"),
    )
