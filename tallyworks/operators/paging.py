"""Reassemble paginated listings from stored pages by following their pagination tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import split_by_size
from tallyworks.operators.skew import null_safe_join
from tallyworks.workspace import checkpoint, checkpoint_with_count

MAX_SMALL_LISTING_PAGES = 512


def flatten_pages(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flatten each listing, keyed on ``by``, into one row per ``item`` with 1-based ``list_pos`` and ``page_no``.

    ``pages`` has one row per listing and ``token`` (null for the first page), with ``next_token`` and an
    ``items`` array. Traversal stops when a page has no next token, or the next page is missing or already
    visited. Unreachable pages are dropped.

    Listings of up to ``MAX_SMALL_LISTING_PAGES`` pages are traversed as an array in a single row. Larger ones
    stay distributed and need O(log n) joins for n pages.
    """
    small_listings, large_listings = split_by_size(
        pages.select(*by, "token", "next_token", "items"),
        by,
        "token",
        MAX_SMALL_LISTING_PAGES,
    )
    flattened = _traverse_page_arrays(small_listings, by)
    return (
        flattened
        if large_listings is None
        else flattened.union(
            _traverse_by_pointer_jumping(checkpoint(large_listings), by)
        )
    )


def _traverse_page_arrays(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Traverse page arrays sorted by token, so that the first page (null token), if any, is at position 1."""

    def visit_next_page(state: Column, _: Column) -> Column:
        next_pos = F.element_at(state["successors"], F.element_at(state["path"], -1))
        can_advance = (next_pos > 0) & ~F.array_contains(state["path"], next_pos)
        return F.when(
            can_advance,
            state.withField("path", F.array_append(state["path"], next_pos)),
        ).otherwise(state)

    def get_page_items(page_pos: Column, path_index: Column) -> Column:
        page_no = (path_index + 1).alias("page_no")
        return F.transform(
            F.element_at("rows", page_pos)["items"],
            lambda x: F.struct(page_no, x.alias("item")),
        )

    successors = F.transform(
        "rows",
        lambda page: F.array_position("rows.token", page["next_token"]).cast("int"),
    )
    initial_state = F.struct(
        successors.alias("successors"), F.array(F.lit(1)).alias("path")
    )
    path = F.aggregate(
        "rows", initial_state, visit_next_page, lambda state: state["path"]
    )
    with_first_page = listings.filter(F.get("rows", 0)["token"].isNull())
    exploded = with_first_page.select(
        *by, F.posexplode(F.flatten(F.transform(path, get_page_items)))
    )
    return exploded.select(
        *by,
        (F.col("pos").cast("bigint") + 1).alias("list_pos"),
        "col.page_no",
        "col.item",
    )


def _traverse_by_pointer_jumping(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Traverse pages by pointer jumping, doubling the number of visited pages in each iteration.

    Each pointer links a page to the ``target`` that is ``stride`` pages ahead and counts the items ``skipped``.
    """
    page_key = [*by, "token"]
    pointers = pages.filter(F.col("next_token").isNotNull()).select(
        *page_key,
        F.col("next_token").alias("target"),
        F.size("items").cast("bigint").alias("skipped"),
    )
    first_pages = pages.filter(F.col("token").isNull()).select(
        *page_key,
        F.lit(1).alias("page_no"),
        F.lit(0).cast("bigint").alias("items_before"),
    )
    visited, visited_count = checkpoint_with_count(first_pages)
    stride = 1
    while True:
        next_pages = null_safe_join(visited, pointers, page_key).select(
            *by,
            "target",
            F.col("page_no") + stride,
            F.col("items_before") + F.col("skipped"),
        )
        # A token cycle revisits pages. Keep the first visit, which has the minimum of both columns.
        first_visit_aggs = [
            F.min(name).alias(name) for name in ("page_no", "items_before")
        ]
        visited, updated_count = checkpoint_with_count(
            visited.union(next_pages).groupBy(*page_key).agg(*first_visit_aggs)
        )
        if updated_count == visited_count:
            break
        two_hops = null_safe_join(
            pointers,
            pointers.toDF(*by, "target", "beyond", "also_skipped"),
            [*by, "target"],
        )
        doubled = two_hops.select(
            *page_key, "beyond", F.col("skipped") + F.col("also_skipped")
        )
        pointers = checkpoint(doubled.toDF(*pointers.columns))
        visited_count = updated_count
        stride = stride * 2

    exploded = null_safe_join(pages, visited, page_key).select(
        "*", F.posexplode("items").alias("pos", "item")
    )
    return exploded.select(
        *by,
        (F.col("items_before") + F.col("pos") + 1).alias("list_pos"),
        "page_no",
        "item",
    )
