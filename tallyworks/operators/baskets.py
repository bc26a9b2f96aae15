"""Collect and concatenate the items of each basket in line order.

A basket of up to ``MAX_SMALL_BASKET_LINES`` lines is processed as a single array. Larger baskets are split into
blocks that are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.groups import split_by_size
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.skew import tiled_join
from tallyworks.session import get_rows_per_task
from tallyworks.workspace import checkpoint

MAX_SMALL_BASKET_LINES = 64
_LINES_PER_BLOCK = 16_384


def split_baskets_into_blocks(
    lines: DataFrame, basket: str, item: str, order: str
) -> DataFrame:
    """Split large baskets into rows of ``items`` from consecutive lines, with ``block`` and ``last_block`` indices."""
    block_size = min(_LINES_PER_BLOCK, get_rows_per_task(lines.sparkSession))
    numbered = with_row_number(
        lines.select(basket, item, order), [order], by=[basket], size_name="_lines"
    )
    return numbered.groupBy(
        basket,
        integer_divide(F.col("row_no") - 1, block_size).alias("block"),
        integer_divide(F.col("_lines") - 1, block_size).alias("last_block"),
    ).agg(F.sort_array(F.collect_list(F.struct("row_no", item)))[item].alias("items"))


def _concat_non_null(texts: Column, separator: str) -> Column:
    """Concatenate the non-null strings in an array, or return null if there are none."""
    return F.when(F.array_max(texts).isNotNull(), F.array_join(texts, separator))


def _concat_large_baskets(
    lines: DataFrame, basket: str, item: str, order: str, separator: str
) -> DataFrame:
    """Concatenate items per block in parallel, then per basket, so the final step is bounded by its output size."""
    blocks = split_baskets_into_blocks(lines, basket, item, order).withColumn(
        "text", _concat_non_null(F.col("items"), separator)
    )
    block_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    return blocks.groupBy(basket).agg(
        F.sum(F.size("items")).alias("line_count"),
        _concat_non_null(block_texts, separator).alias("item_list"),
    )


def ordered_concat(
    lines: DataFrame,
    basket: str,
    item: str,
    order: str,
    separator: str = ", ",
    min_lines: int = 1,
) -> DataFrame:
    """Return the ``line_count`` and concatenated ``item_list`` of each basket with at least ``min_lines`` lines."""
    small_baskets, large_basket_lines = split_by_size(
        lines.select(basket, item, order),
        [basket],
        order,
        MAX_SMALL_BASKET_LINES,
        min_lines,
    )
    item_lists = small_baskets.select(
        basket,
        F.size("rows").cast("bigint").alias("line_count"),
        _concat_non_null(F.col("rows")[item], separator).alias("item_list"),
    )
    return (
        item_lists
        if large_basket_lines is None
        else item_lists.union(
            _concat_large_baskets(large_basket_lines, basket, item, order, separator)
        )
    )


def attach_group_concat(
    lines: DataFrame,
    basket: str,
    item: str,
    order: str,
    separator: str = ", ",
    min_lines: int = 1,
) -> DataFrame:
    """Add each basket's ``item_list`` to its lines, dropping baskets with fewer than ``min_lines`` lines."""
    small_baskets, large_basket_lines = split_by_size(
        lines, [basket], order, MAX_SMALL_BASKET_LINES, min_lines
    )
    with_item_list = small_baskets.withColumn(
        "item_list", _concat_non_null(F.col("rows")[item], separator)
    )
    small_basket_lines = with_item_list.select(
        basket, "item_list", F.inline("rows")
    ).select(*lines.columns, "item_list")
    if large_basket_lines is None:
        return small_basket_lines
    item_lists = checkpoint(
        _concat_large_baskets(large_basket_lines, basket, item, order, separator)
    )
    # Every line receives the full list, which is as large as all the lines combined, so size both sides by line count.
    join_sizes = item_lists.select(basket, "line_count", "line_count").toDF(
        basket, "left_rows", "right_rows"
    )
    return small_basket_lines.unionByName(
        tiled_join(large_basket_lines, item_lists.drop("line_count"), join_sizes, order)
    )
