"""Test the pigeonhole similarity join against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyworks.llm.embedding_dedup import (
    CosineJoinConfig,
    find_embedding_duplicates,
    choose_sign_bits,
)
from tallyworks.llm.range_join import range_join
from tests.llm.plain import cluster_by_cosine
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_rows_equal


def vectors(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


@pytest.mark.parametrize(
    ("dims", "tile_rows"), [(64, 8192), (64, 60), (13, 100), (384, 150)]
)
def test_counts_each_similar_pair_once_regardless_of_tile_size(spark, dims, tile_rows):
    rng = np.random.default_rng(dims)
    centroids = rng.standard_normal((150, dims))
    near_threshold = centroids[rng.integers(1, 40, 250)] + 0.23 * rng.standard_normal(
        (250, dims)
    )
    dense_cluster = centroids[0] + 0.1 * rng.standard_normal((250, dims))
    embeddings = np.vstack(
        [
            centroids,
            near_threshold,
            dense_cluster,
            near_threshold[:20],
            8 * centroids[100:110],
        ]
    )
    embeddings = rng.permutation(embeddings).astype(np.float32)
    result_df = find_embedding_duplicates(
        vectors(spark, enumerate(embeddings.tolist())),
        CosineJoinConfig(tile_rows=tile_rows),
    )
    assert_rows_equal(result_df, cluster_by_cosine(embeddings))


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    duplicates = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300, 1e299]),
        (23, [1e-300, 0.0]),
    ]
    unmatched = [
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (32, [2.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _ in [*enumerate(invalid), *unmatched]
    ]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert_rows_equal(
        find_embedding_duplicates(
            vectors(spark, [*enumerate(invalid), *duplicates, *unmatched], "double")
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000001])]
    result_df = find_embedding_duplicates(
        vectors(spark, rows, "double"), CosineJoinConfig(cosine=0.8)
    )
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_table_has_no_duplicates(spark):
    assert_rows_equal(find_embedding_duplicates(vectors(spark, [])), [])


@pytest.mark.parametrize(
    ("rows", "dims", "spread"),
    [(1, 8, 100), (3000, 8, 60), (900, 1, 300), (4300, 3, 0)],
)
def test_range_join_returns_each_pair_within_radius_once(rows, dims, spread):
    points = np.rint(
        np.random.default_rng(rows).normal(0, spread, (rows, dims))
    ).astype(np.float32)
    pair_counts = np.zeros((rows, rows), np.int8)
    for candidates in range_join(points, 10_000):
        pair_counts[candidates.left, candidates.right] += candidates.alive
    squared_distances = sum(np.square(axis[:, None] - axis) for axis in points.T)
    assert np.array_equal(
        pair_counts + pair_counts.T,
        (squared_distances <= 10_000) & ~np.eye(rows, dtype=bool),
    )


def test_range_join_compares_smaller_fraction_of_pairs_as_input_grows():
    def fraction_compared(n_rows):
        points = np.rint(np.random.default_rng(0).normal(0, 128, (n_rows, 8))).astype(
            np.float32
        )
        return sum(
            candidates.alive.size for candidates in range_join(points, 13_000)
        ) / math.comb(n_rows, 2)

    assert fraction_compared(32_000) < min(0.15, fraction_compared(4000) / 2)


def test_part_rows_decreases_with_dimensionality():
    assert [CosineJoinConfig().part_rows(dims) for dims in (2, 64, 4096, 2**22)] == [
        2**16,
        2**15,
        512,
        1,
    ]


def test_splits_blocks_only_when_it_reduces_replication():
    low_dim_bits = [
        choose_sign_bits(CosineJoinConfig(), n_rows, 64)
        for n_rows in (0, 1000, 300_000, 10**8)
    ]
    assert low_dim_bits[:2] == [0, 0] and 0 < low_dim_bits[2] < low_dim_bits[3] == 8
    assert choose_sign_bits(CosineJoinConfig(), 300_000, 768) == 0
