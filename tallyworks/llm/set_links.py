"""Cluster similar sets within groups of any size, without materializing all pairs in a group.

Connected components need only a spanning forest. Each task therefore takes a tile of two blocks of a group, computes
all intersection sizes as a matrix product, and emits at most one edge per set. A small group is a single tile.
A large group is processed in three steps:

1. Compare adjacent blocks in a ring. This takes linear time and connects large near-duplicate clusters.
2. Prune sets that have too many unique features to be similar to any other set. This is also linear, and
   removes texts that only share a passage.
3. Compare the sets still outside the group's largest component with every block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    to_list_array,
    merge_components,
    lengths_to_row_indices,
    row_sums,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.tasks import (
    map_groups,
    store,
    store_with_count,
    store_with_metric,
    make_text_udf,
    column_type_string,
)
from tallyworks.operators.skew import null_safe_join

BLOCK_SETS = 1024

# Decodes a column of encoded sets into flat 64-bit features and row offsets.
Decoder = Callable[[pa.Array | pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

# A set with more features than this counts as multiple sets towards the block size.
_FEATURES_PER_SET = 512
# With up to three blocks, all blocks in the ring are adjacent, so the ring pass compares every pair.
_FULL_COMPARISON_ROUND = 3
_MATRIX_COLUMNS = 2048


def find_similar_pairs(
    features: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs of sets in one tile with Jaccard similarity of at least ``threshold``, using exact arithmetic."""
    sizes = np.diff(offsets)
    _, columns, feature_counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    is_shared = feature_counts[columns] > 1
    is_candidate = (
        row_sums(is_shared, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    )
    candidates = np.flatnonzero(is_candidate)
    set_indices = lengths_to_row_indices(sizes)
    is_shared &= is_candidate[set_indices]
    rows = (np.cumsum(is_candidate) - 1)[set_indices[is_shared]]
    columns = (np.cumsum(feature_counts > 1) - 1)[columns[is_shared]]

    intersection_sizes = np.zeros((len(candidates), len(candidates)), np.int64)
    chunk_ids = columns // _MATRIX_COLUMNS
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros((len(candidates), _MATRIX_COLUMNS), np.float32)
        incidence[
            rows[chunk_ids == chunk_id],
            columns[chunk_ids == chunk_id] % _MATRIX_COLUMNS,
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    union_sizes = sizes[candidates, None] + sizes[candidates] - intersection_sizes
    left, right = np.nonzero(
        np.triu(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator,
            1,
        )
    )
    return candidates[left], candidates[right]


def block_count(sets_per_block: int) -> Column:
    """Build an aggregate that computes a group's number of ``blocks`` from the ``n_features`` of its sets."""
    n_blocks = F.ceil(
        F.sum(F.greatest("n_features", F.lit(_FEATURES_PER_SET)))
        / (sets_per_block * _FEATURES_PER_SET)
    )
    return F.when(n_blocks > 2, n_blocks).otherwise(1).alias("blocks")


def cluster_within_groups(
    members: DataFrame, sets: DataFrame, decode: Decoder, threshold: Fraction
) -> DataFrame:
    """Return ``connected_components``, linking nodes in the same group with set similarity of at least ``threshold``.

    ``members`` has ``group``, ``node`` and the group's ``block_count``. ``sets`` has ``node``, its encoded
    ``features`` and their count ``n_features``; it is read more than once, so it should be materialized.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = (tile := tile.sort_by("node"))["node"]
        indices = np.arange(len(tile))
        labels = merge_components(
            indices, *find_similar_pairs(*decode(tile["features"]), threshold)
        )
        return pa.table({"node": nodes, "component": nodes.take(labels)}).filter(
            labels != indices
        )

    def find_edges(group_members: DataFrame, tiles: Column) -> DataFrame:
        tiled_sets = group_members.join(sets, "node").select(
            "group", F.explode(tiles).alias("tile"), "node", "features"
        )
        node_type = column_type_string(sets, "node")
        return map_groups(
            tiled_sets,
            ["group", "tile"],
            build_spanning_forest,
            f"node {node_type}, component {node_type}",
        )

    members, max_blocks = store_with_metric(
        members, "members", F.zeroifnull(F.max("blocks"))
    )
    block = _assign_block("blocks")
    components = connected_components(
        find_edges(
            members, F.array_distinct(F.array(block, (block + 1) % F.col("blocks")))
        )
    )
    if max_blocks <= _FULL_COMPARISON_ROUND:
        return components

    large_group_members = members.filter(F.col("blocks") > _FULL_COMPARISON_ROUND)
    isolated_nodes = _find_isolated_nodes(
        sets.join(large_group_members, "node", "semi"), decode, threshold
    )
    unresolved, n_unresolved = store_with_count(
        _get_unresolved_members(
            large_group_members.join(isolated_nodes, "node", "anti"), components
        ),
        "strays",
    )
    if not n_unresolved:
        return components
    # Tiles form a ``stray_blocks`` x ``blocks`` grid. Every set is replicated to all tiles in its column, and a set
    # outside the largest component also to all tiles in its row.
    column_tiles = F.transform(
        _index_sequence("stray_blocks"), lambda row: row * F.col("blocks") + block
    )
    row_tiles = F.transform(
        _index_sequence("blocks"),
        lambda column: _assign_block("stray_blocks") * F.col("blocks") + column,
    )
    tiles = F.when(F.col("stray"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return connected_components(components.union(find_edges(unresolved, tiles)))


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _find_isolated_nodes(
    sets: DataFrame, decode: Decoder, threshold: Fraction
) -> DataFrame:
    """Find the nodes that share too few features with all other nodes combined to reach ``threshold`` with any."""

    def decode_features(encoded: pa.Array) -> pa.Array:
        features, offsets = decode(encoded)
        return to_list_array(features.view(np.int64), offsets)

    features = make_text_udf(sets.sparkSession, decode_features, "array<bigint>")(
        "features"
    )
    by_feature = sets.select("node", F.explode(features).alias("feature")).groupBy(
        "feature"
    )
    unique_features = by_feature.agg(
        F.min("node").alias("node"), F.count("*").alias("uses")
    ).filter("uses = 1")
    sizes = sets.groupBy("node").agg(
        F.sum("n_features").alias("total"), F.min("n_features").alias("smallest")
    )
    n_shared = F.col("total") - F.col("count")
    is_isolated = (
        n_shared * threshold.denominator
        < F.col("smallest").cast("bigint") * threshold.numerator
    )
    return (
        sizes.join(unique_features.groupBy("node").count(), "node")
        .filter(is_isolated)
        .select("node")
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that still have multiple components. ``stray`` flags those outside the largest."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = store(labelled, "members")
    groups = labelled.groupBy("group", "component").count().groupBy("group")
    largest_components = groups.agg(
        F.max(F.struct("count", "component")).alias("main"),
        F.sum("count").alias("size"),
    )
    return null_safe_join(
        labelled, largest_components.filter("main.count < size"), ["group"]
    ).select(
        "group",
        "node",
        "blocks",
        (F.col("component") != F.col("main.component")).alias("stray"),
        F.ceil(F.col("blocks") * (1 - F.col("main.count") / F.col("size"))).alias(
            "stray_blocks"
        ),
    )
