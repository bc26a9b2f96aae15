"""Aggregate cleaned sales lines by time, location and product. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import prevent_inlining
from tallyworks.functions.numbers import safe_divide
from tallyworks.operators.joins import union_all
from tallyworks.operators.ordering import with_rank
from tallyworks.operators.sketches import approx_distinct_rollup

MONEY_TOTAL_TYPE = "decimal(28,2)"


def line_count() -> Column:
    """Return the aggregate expression for the number of order lines."""
    return F.count("*").alias("line_count")


def units() -> Column:
    """Return the aggregate expression for total units sold."""
    return F.sum("quantity_ordered").alias("units")


def revenue() -> Column:
    """Return the aggregate expression for total revenue."""
    return F.sum("amount").alias("revenue")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return units and revenue per calendar month across all years, ranked by revenue."""
    monthly_df = sales.groupBy("order_month").agg(units(), revenue())
    # The unpartitioned window is safe because it holds at most 12 rows.
    return monthly_df.withColumn(
        "rank_no", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("bigint")
    )


def city_sales(sales: DataFrame) -> DataFrame:
    """Return line count, units and revenue per city and state, ranked by revenue."""
    return with_rank(
        sales.groupBy("city_state").agg(line_count(), units(), revenue()), "revenue"
    )


def hourly_order_lines(sales: DataFrame) -> DataFrame:
    """Count order lines (not orders) by hour of day."""
    return sales.groupBy("order_hour").agg(line_count())


def product_quantity_price(sales: DataFrame) -> DataFrame:
    """Return units sold and unweighted mean price per product, ranked by units."""
    mean_price = safe_divide(F.sum("price_each"), F.count("*")).alias("mean_price")
    return with_rank(sales.groupBy("product").agg(units(), mean_price), "units")


def monthly_best_products(sales: DataFrame) -> DataFrame:
    """Return each month's top product by units and by revenue, including ties."""
    product_totals_df = (
        sales.filter(F.col("product").isNotNull())
        .groupBy("order_month", "product")
        .agg(units(), revenue())
    )
    measures = F.create_map(F.lit("units"), "units", F.lit("revenue"), "revenue")
    unpivoted_df = product_totals_df.select(
        "*", F.explode(measures).alias("measure", "score")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its top-ranked rows.
    rank = F.rank().over(
        Window.partitionBy("order_month", "measure").orderBy(F.desc("score"))
    )
    top_products_df = unpivoted_df.withColumn("place", rank).filter("place = 1")
    return top_products_df.select(
        "order_month", "measure", "product", "units", "revenue"
    )


def city_peak_hours(sales: DataFrame) -> DataFrame:
    """Compute each hour's share of a city's order lines and flag the peak hours, including ties."""
    with_city_df = sales.withColumn(
        "city_state", prevent_inlining(F.col("city_state"))
    ).dropna(subset=["city_state"])
    hourly_df = with_city_df.groupBy("city_state", "order_hour").agg(line_count())
    num_lines = F.col("line_count")
    city_window = Window.partitionBy("city_state")
    return hourly_df.withColumns(
        {
            "line_share": num_lines / F.sum(num_lines).over(city_window),
            "is_peak": num_lines == F.max(num_lines).over(city_window),
        }
    )


def distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct order and address counts per month, plus a grand total row with a null month."""
    estimates = {"order_estimate": "order_id", "buyer_estimate": "purchase_address"}
    return approx_distinct_rollup(sales, "order_month", estimates).withColumnRenamed(
        "n", "line_count"
    )


def _select_top_result(
    question: str, df: DataFrame, measure: str, *key_columns: str
) -> DataFrame:
    top_row_df = (
        df.dropna(subset=key_columns).orderBy(F.desc(measure), *key_columns).limit(1)
    )
    answer = F.concat_ws(" + ", *(F.col(name).cast("string") for name in key_columns))
    return top_row_df.select(
        F.lit(question).alias("question"),
        answer.alias("answer"),
        F.col(measure).cast(MONEY_TOTAL_TYPE).alias("figure"),
    )


def summarize_top_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the top result and its value for each business question, given result tables keyed by function name."""
    return union_all(
        [
            _select_top_result(
                "best_month", tables["monthly_sales"], "revenue", "order_month"
            ),
            _select_top_result(
                "best_city", tables["city_sales"], "revenue", "city_state"
            ),
            _select_top_result(
                "busiest_hour", tables["hourly_order_lines"], "line_count", "order_hour"
            ),
            _select_top_result(
                "top_pair",
                tables["top_product_pairs"],
                "occurrences",
                "product_1",
                "product_2",
            ),
            _select_top_result(
                "top_product", tables["product_quantity_price"], "units", "product"
            ),
        ]
    )
