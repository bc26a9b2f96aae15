"""Frequent itemset mining with no limit on itemset size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import union_all
from tallyworks.operators.skew import (
    GROUP_SIZE_COLUMN,
    null_safe_join,
    group_size_agg,
    skew_aware_join,
    size_stats_agg,
)
from tallyworks.operators.tabulation import group_sum_numeric
from tallyworks.workspace import checkpoint, checkpoint_with_metrics


def frequent_itemsets(
    lines: DataFrame, basket: str, item: str, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find all itemsets of two or more items that meet both ``min_baskets`` and ``min_support``.

    Returns the sorted ``items``, ``basket_count``, ``support`` (the fraction of baskets containing the
    itemset) and ``lift`` (the ratio of observed support to the support expected for independent items).

    Each iteration extends only the frequent itemsets, by one item. Baskets are first reduced to their
    distinct frequent items, of which there are at most (mean basket size / ``min_support``) overall. MLlib's
    FPGrowth is not used because a single basket of a few hundred items causes a stack overflow.
    """
    projected = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    basket_items = checkpoint(projected.filter(F.col("item").isNotNull()).distinct())
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("count"), group_size_agg())
        .filter(F.col("count") >= min_count)
    )
    frequent_items, metrics = checkpoint_with_metrics(
        frequent_items, size=size_stats_agg(frequent_items)
    )

    frequent_basket_items = skew_aware_join(
        basket_items, frequent_items, ["item"], size=metrics["size"]
    )
    baskets = frequent_basket_items.groupBy("basket").agg(
        F.collect_list("item").alias("tail")
    )
    candidates = baskets.select(
        F.slice("tail", 1, 0).alias("prefix"),
        F.sort_array("tail").alias("tail"),
        F.lit(1).alias("baskets"),
    )
    itemsets_by_level = []
    while candidates is not None:
        itemsets, candidates = _extend_prefixes(candidates, min_count)
        itemsets_by_level.append(itemsets)

    with_item_counts = null_safe_join(
        union_all(itemsets_by_level).withColumn("item", F.explode("items")),
        frequent_items,
        ["item"],
    )
    support = F.col("basket_count") / num_baskets
    return with_item_counts.groupBy("items", "basket_count").agg(
        support.alias("support"),
        (support / F.product(F.col("count") / num_baskets)).alias("lift"),
    )


def _extend_prefixes(
    candidates: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the frequent itemsets two items longer than the prefixes, and the next candidates, if any.

    Each row of ``candidates`` has a count (``baskets``) of baskets containing its ``prefix`` and its entire
    ``tail``. Tail items sort after the prefix, and each forms a frequent itemset with it.
    """
    merged = group_sum_numeric(
        candidates.filter(F.size("tail") > 1), ["prefix", "tail"]
    )
    exploded = checkpoint(merged).select(
        "*", F.posexplode("tail").alias("place", "item")
    )
    extended = exploded.select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
        "baskets",
    )
    suffixes = (
        extended.withColumn("item", F.explode("tail"))
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("basket_count"), group_size_agg())
        .filter(F.col("basket_count") >= min_count)
        .groupBy("prefix")
        .agg(
            F.collect_list(F.struct("item", "basket_count")).alias("endings"),
            F.sum(GROUP_SIZE_COLUMN).alias(GROUP_SIZE_COLUMN),
        )
    )
    is_extendable = F.size("endings") > 1
    suffixes, metrics = checkpoint_with_metrics(
        suffixes,
        forks=F.count_if(is_extendable),
        size=size_stats_agg(suffixes, is_extendable),
    )
    itemsets = suffixes.select("prefix", F.inline("endings")).select(
        F.array_append("prefix", F.col("item")).alias("items"), "basket_count"
    )
    if not metrics["forks"]:
        return itemsets, None
    next_candidates = skew_aware_join(
        extended.filter(F.size("tail") > 1),
        suffixes.filter(is_extendable),
        ["prefix"],
        size=metrics["size"],
    )
    return itemsets, next_candidates.select(
        "prefix", F.array_intersect("tail", "endings.item").alias("tail"), "baskets"
    )
