"""Seasonality analysis by product category on cleaned sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import safe_divide
from tallyworks.functions.text import split_at_first
from tallyworks.operators.ordering import with_rank
from tallyworks.operators.regression import linear_fit
from tallyworks.plans.sales.revenue import MONEY_TOTAL_TYPE, revenue, units
from tallyworks.workspace import checkpoint_with_metrics

_MONTHS = range(1, 13)


def category_seasonality(sales: DataFrame) -> DataFrame:
    """Return the rank, seasonal index and trend over the year for every category in every month with sales.

    The category is the lowercased product name without its first word, the brand. The seasonal index is the
    category's share of the month's units divided by its share of all units.
    """
    first_word, unbranded_name = split_at_first(F.lower(F.trim("product")), " ")
    categorized_df = sales.dropna(subset=["product"]).withColumn(
        "category", F.coalesce(unbranded_name, first_word)
    )
    month = F.col("order_month")
    category_sales_df, metrics = checkpoint_with_metrics(
        categorized_df.groupBy("category", month).agg(units(), revenue()),
        by_month=F.array(
            *(
                F.sum(F.when(month == month_num, F.col("units")))
                for month_num in _MONTHS
            )
        ),
    )
    monthly_totals = [
        (month_num, total)
        for month_num, total in zip(_MONTHS, metrics["by_month"])
        if total is not None
    ]
    units_by_month = F.create_map(
        *(F.lit(value) for entry in monthly_totals for value in entry)
    ).cast("map<int, bigint>")

    category_shares_df = category_sales_df.groupBy("category").agg(
        safe_divide(F.sum("units"), F.lit(sum(dict(monthly_totals).values()))).alias(
            "share"
        )
    )
    grid_df = category_shares_df.select(
        "*", F.explode(units_by_month).alias("order_month", "month_units")
    )
    zero_filled_df = grid_df.join(
        category_sales_df, ["category", "order_month"], "left"
    ).withColumns(
        {
            "units": F.zeroifnull("units"),
            "revenue": F.zeroifnull("revenue").cast(MONEY_TOTAL_TYPE),
        }
    )
    ranked_df = with_rank(zero_filled_df, "units", by=["order_month"])
    return ranked_df.join(
        linear_fit(ranked_df, "order_month", "units", ["category"]), "category"
    ).select(
        *category_sales_df.columns,
        "rank_no",
        safe_divide("units", "month_units", "share").alias("seasonal_index"),
        F.col("r").alias("month_r"),
    )
