"""Sales queries over the raw order rows in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.sales import cleaning, inspection, orders, revenue, seasons
from tallyworks.sources.tables import read_table


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(_read_order_lines(spark, data_dir))


def incomplete_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that are blank or have missing fields."""
    return inspection.find_incomplete_rows(_read_order_lines(spark, data_dir))


def order_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows and the total row count of each order file."""
    return inspection.preview_files(_read_order_lines(spark, data_dir))


def order_lines_stride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50% systematic sample that preserves each product's share of rows."""
    return inspection.systematic_sample(_read_order_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by revenue."""
    return revenue.monthly_sales(_load_clean_sales(spark, data_dir))


def city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue."""
    return revenue.city_sales(_load_clean_sales(spark, data_dir))


def hourly_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by hour of day."""
    return revenue.hourly_order_lines(_load_clean_sales(spark, data_dir))


def product_quantity_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold, with their mean price."""
    return revenue.product_quantity_price(_load_clean_sales(spark, data_dir))


def monthly_best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top products by units and by revenue."""
    return revenue.monthly_best_products(_load_clean_sales(spark, data_dir))


def city_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly distribution of order lines, flagging peak hours."""
    return revenue.city_peak_hours(_load_clean_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and buyer counts per month and overall."""
    return revenue.distinct_buyers(_load_clean_sales(spark, data_dir))


def multi_item_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in each multi-line order."""
    return orders.multi_item_orders(_load_clean_sales(spark, data_dir))


def multi_item_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of multi-line orders, each with its order's product list."""
    return orders.multi_item_order_lines(_load_clean_sales(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of each product pair within an order, preserving line order."""
    return orders.product_pair_counts(_load_clean_sales(spark, data_dir))


def top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product pairs most frequently ordered together."""
    return orders.top_product_pairs(_load_clean_sales(spark, data_dir))


def top_product_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product triples most frequently ordered together."""
    return orders.top_product_triples(_load_clean_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets with their support and lift."""
    # Duplicate lines can't change an order's product set, so skip deduplication to avoid a shuffle.
    return orders.frequent_product_sets(
        cleaning.typed_lines(
            cleaning.empty_strings_to_null(_read_order_lines(spark, data_dir))
        )
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by units sold in each month and measure their seasonality."""
    return seasons.category_seasonality(_load_clean_sales(spark, data_dir))
