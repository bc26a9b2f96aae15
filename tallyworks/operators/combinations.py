"""Count ordered item combinations within baskets.

Baskets with up to ``MAX_SMALL_BASKET_LINES`` lines are collected into an array and enumerated. Larger baskets
are split into blocks processed by separate tasks, and their combinations are counted from cumulative item
counts without being enumerated. Both methods are exact.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.baskets import (
    MAX_SMALL_BASKET_LINES,
    split_baskets_into_blocks,
)
from tallyworks.operators.groups import (
    GroupsBySize,
    split_by_size,
    repartition_for_compute,
)
from tallyworks.operators.kernels import count_block_combinations
from tallyworks.operators.ordering import top_k
from tallyworks.operators.skew import null_safe_join, semi_join
from tallyworks.operators.tabulation import group_sum_numeric
from tallyworks.workspace import checkpoint, checkpoint_with_metrics


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _split_baskets_by_size(
    lines: DataFrame, basket: str, item: str, order: str, size: int
) -> GroupsBySize:
    if size not in (2, 3):
        raise ValueError(
            "Ordered combinations are counted for 2 or 3 items; see frequent_itemsets for more"
        )
    projected = lines.select(
        F.col(basket).alias("basket"),
        F.col(item).alias("item"),
        F.col(order).alias("line"),
    )
    return split_by_size(
        projected.where(F.col("item").isNotNull()),
        ["basket"],
        "line",
        MAX_SMALL_BASKET_LINES,
        size,
    )


def _generate_small_basket_combinations(
    small_baskets: DataFrame, size: int
) -> DataFrame:
    """Enumerate and count combinations by repeatedly exploding the items after the last selected position."""
    combinations = small_baskets.select(F.col("rows.item").alias("rest"))
    for item_col in _item_columns(size):
        combinations = combinations.select(
            "*", F.posexplode("rest").alias("place", item_col)
        )
        combinations = combinations.withColumn(
            "rest", F.slice("rest", F.col("place") + 2, MAX_SMALL_BASKET_LINES)
        ).drop("place")
    return combinations.groupBy(*_item_columns(size)).agg(
        F.count("*").alias("occurrences")
    )


def _cumulative_item_counts(blocks: DataFrame) -> DataFrame:
    """Return, per block, the basket's distinct item ``names`` and their counts in ``earlier`` blocks and in ``total``."""
    lines = blocks.select(
        "basket",
        "block",
        "last_block",
        F.explode("items").alias("item"),
        F.lit(1).alias("n"),
    )
    basket_items = lines.select("basket", "last_block", "item").distinct()
    zero_counts = basket_items.select(
        "*",
        F.explode(F.sequence(F.lit(0), "last_block")).alias("block"),
        F.lit(0).alias("n"),
    )
    block_counts = (
        lines.unionByName(zero_counts)
        .groupBy("basket", "item", "block")
        .agg(F.sum("n").alias("n"))
    )
    item_window = Window.partitionBy("basket", "item")
    item_counts = F.struct(
        F.col("item").alias("names"),
        (F.sum("n").over(item_window.orderBy("block")) - F.col("n")).alias("earlier"),
        F.sum("n").over(item_window).alias("total"),
    )
    collected = (
        block_counts.withColumn("tally", item_counts)
        .groupBy("basket", "block")
        .agg(F.collect_list("tally").alias("all"))
    )
    return collected.select("basket", "block", "all.names", "all.earlier", "all.total")


def _add_large_basket_combinations(
    counts: DataFrame, large_baskets: DataFrame, size: int
) -> DataFrame:
    """Add the combination counts from large baskets to ``counts``."""
    blocks = checkpoint(
        split_baskets_into_blocks(large_baskets, "basket", "item", "line")
    )
    blocks_with_counts = repartition_for_compute(
        blocks.join(_cumulative_item_counts(blocks), ["basket", "block"])
    )
    partial_counts = blocks_with_counts.mapInPandas(
        partial(count_block_combinations, size=size), counts.schema
    )
    return group_sum_numeric(counts.union(partial_counts), _item_columns(size))


def _prune_top_k_candidates(
    small_counts: DataFrame,
    max_small_count: int,
    large_baskets: DataFrame,
    size: int,
    k: int,
) -> DataFrame:
    """Filter large-basket lines to items that could appear in a top ``k`` combination.

    For each item, compute the ``size``-norm of its line counts per basket. By Hölder's inequality, a
    combination's count in the large baskets is at most the product of its items' norms. Counting only the
    items with the largest norms gives a lower bound on the ``k``-th highest count. Items whose upper bound
    falls below that threshold cannot affect the result and are pruned.
    """
    basket_counts = large_baskets.groupBy("item", "basket").count()
    norm = F.pow(F.sum(F.pow("count", size)), 1 / size).alias("norm")
    norms, metrics = checkpoint_with_metrics(
        basket_counts.groupBy("item").agg(norm), heaviest=F.max("norm")
    )
    top_items = (
        norms.orderBy(F.desc("norm"), "item")
        .limit(2 * math.ceil(k ** (1 / size)))
        .select("item")
    )
    lower_bounds = _add_large_basket_combinations(
        small_counts,
        null_safe_join(large_baskets, F.broadcast(top_items), ["item"]),
        size,
    )
    top_counts = top_k(lower_bounds, [F.desc("occurrences")], k)
    threshold = (
        top_counts.where(F.col("rank_no") == k).agg(F.max("occurrences")).first()[0]
        or 0
    )
    # The margin covers floating-point error in the norms.
    upper_bound = (
        F.col("norm") * (metrics["heaviest"] ** (size - 1) * (1 + 1e-6))
        + max_small_count
    )
    return semi_join(
        large_baskets, norms.where(upper_bound >= threshold).select("item")
    )


def _rename_item_columns(item: str, counts: DataFrame, size: int) -> DataFrame:
    return counts.withColumnsRenamed(
        {item_col: item_col.replace("item", item) for item_col in _item_columns(size)}
    )


def count_combinations(
    lines: DataFrame, basket: str, item: str, order: str, size: int
) -> DataFrame:
    """Count combinations of ``size`` (2 or 3) non-null items within baskets, preserving line order.

    Lines B, A, B produce the pairs (B, A), (B, B) and (A, B). Returns ``<item>_1`` through ``<item>_<size>``
    and ``occurrences``. ``order`` must be unique within a basket.
    """
    small_baskets, large_baskets = _split_baskets_by_size(
        lines, basket, item, order, size
    )
    counts = _generate_small_basket_combinations(small_baskets, size)
    return _rename_item_columns(
        item,
        (
            counts
            if large_baskets is None
            else _add_large_basket_combinations(counts, large_baskets, size)
        ),
        size,
    )


def top_combinations(
    lines: DataFrame, basket: str, item: str, order: str, size: int, k: int
) -> DataFrame:
    """Return the ``k`` most frequent results of ``count_combinations`` with ``rank_no``, breaking ties by item."""
    small_baskets, large_baskets = _split_baskets_by_size(
        lines, basket, item, order, size
    )
    counts = _generate_small_basket_combinations(small_baskets, size)
    if large_baskets is not None:
        counts, metrics = checkpoint_with_metrics(counts, most=F.max("occurrences"))
        candidates = _prune_top_k_candidates(
            counts, metrics["most"] or 0, checkpoint(large_baskets), size, k
        )
        counts = _add_large_basket_combinations(counts, candidates, size)
    top_counts = top_k(counts, [F.desc("occurrences"), *_item_columns(size)], k)
    return _rename_item_columns(
        item, top_counts.select("rank_no", *counts.columns), size
    )
