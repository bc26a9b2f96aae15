"""Full-batch spherical k-means over sparse term vectors.

All weights are integers, so sums are exact and the clusters do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.kernels import Centroids, label_clusters, tally_clusters

# Feature hashing bounds the size of the centroids, which are broadcast to every task, without dropping any terms.
NUM_FEATURES = 2**18
NUM_ITERATIONS = 8

_ROW_SCALE = 2**12
_CENTROID_SCALE = 2**20
_CANDIDATES_PER_CLUSTER = 8
_RESEED_ITERATION = 3
# A cluster is redundant if its cosine similarity to another exceeds the threshold. A row is a poor fit if its
# similarity to the nearest centroid is below the given ratio of the average.
_REDUNDANCY_COSINE_THRESHOLD = 0.3
_POOR_FIT_RATIO = 0.5
_CLUSTER_STATS_SCHEMA = "slot bigint, weight bigint, misfit bigint, draw bigint, terms array<int>, weights array<int>"

Vector = tuple[np.ndarray, np.ndarray]


def build_term_vector(term_col: str, weight: Column) -> Column:
    """Return an aggregate expression that builds an L2-normalised ``vector`` from a group's weighted terms."""
    feature_index = F.pmod(F.hash(term_col), NUM_FEATURES)
    entries = F.sort_array(
        F.collect_list(F.struct(feature_index.alias("term"), weight.alias("weight")))
    )

    def normalize(squared_norm: Column) -> Column:
        weights = F.transform(
            entries["weight"],
            lambda x: F.ceil(x / F.sqrt(squared_norm) * _ROW_SCALE).cast("int"),
        )
        return F.struct(entries["term"].alias("terms"), weights.alias("weights"))

    return F.aggregate(
        entries["weight"], F.lit(0.0), lambda acc, x: acc + x**2, normalize
    ).alias("vector")


def fit_clusters(
    vectors: DataFrame,
    key: str,
    n_clusters: int,
    seed: int = 0,
    n_iterations: int = NUM_ITERATIONS,
) -> Centroids:
    """Fit ``n_clusters`` centroids to materialised rows of ``key`` and ``vector``, or fewer if rows are too similar.

    The initial centroids are the most dissimilar rows in a sample chosen by key hash. The sample can miss a small
    topic, so partway through training the most redundant cluster is reseeded from the worst-fitting row.
    """
    spark = vectors.sparkSession
    training_df = vectors.select(F.xxhash64(key, F.lit(seed)).alias("draw"), "vector.*")
    centroids = Centroids(np.zeros(1, np.int64), np.zeros((n_clusters, 1), np.int32))
    for iteration in range(n_iterations + 1):
        broadcast_centroids = spark.sparkContext.broadcast(tuple(centroids))
        compute_stats = partial(
            tally_clusters,
            broadcast_centroids,
            NUM_FEATURES,
            n_clusters * _CANDIDATES_PER_CLUSTER,
        )
        worst_fit = F.max(
            F.when(F.col("slot") < 0, F.struct("misfit", "draw", "terms", "weights"))
        )
        stats_df = (
            training_df.mapInArrow(compute_stats, _CLUSTER_STATS_SCHEMA)
            .groupBy("slot")
            .agg(F.sum("weight").alias("sum"), worst_fit.alias("worst"))
        )
        stats = stats_df.toArrow().sort_by("slot")
        broadcast_centroids.destroy()

        slots = stats["slot"].to_numpy()
        weights = stats["sum"].to_numpy()
        candidates = [
            (np.array(row["terms"]), np.array(row["weights"]))
            for row in stats["worst"].drop_null().to_pylist()
        ]
        cluster_ids, term_ids = np.divmod(slots[slots >= 0], NUM_FEATURES)
        terms = np.unique(
            np.concatenate(
                [[0], term_ids, *(candidate_terms for candidate_terms, _ in candidates)]
            )
        )
        sums = np.zeros((n_clusters, len(terms)))
        sums[cluster_ids, np.searchsorted(terms, term_ids)] = weights[slots >= 0]
        centroids = Centroids(terms, _normalize_centroids(sums))
        if iteration == _RESEED_ITERATION and candidates:
            _clear_redundant_cluster(
                centroids,
                np.linalg.norm(sums, axis=1) / weights[slots < 0].sum(),
                candidates,
            )
        _seed_empty_clusters(centroids, candidates)
    return centroids


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(sums, axis=-1, keepdims=True), 1)
    return np.ceil(sums / norms * _CENTROID_SCALE).astype(np.int32)


def _max_similarities(centroids: Centroids, candidates: list[Vector]) -> np.ndarray:
    terms, weights = map(np.concatenate, zip(*candidates))
    offsets = np.cumsum(
        [0, *(len(candidate_terms) for candidate_terms, _ in candidates[:-1])]
    )
    return centroids.similarities(terms, weights, offsets).max(axis=0)


def _clear_redundant_cluster(
    centroids: Centroids, contributions: np.ndarray, candidates: list[Vector]
) -> None:
    """Zero out the redundant centroid that contributes least, if any candidate is a poor fit for every cluster."""
    unit_centroids = centroids.weights / _CENTROID_SCALE
    max_cosine = (
        unit_centroids @ unit_centroids.T * (1 - np.eye(len(unit_centroids)))
    ).max(axis=1)
    has_poor_fit = (
        _max_similarities(centroids, candidates).min() / _CENTROID_SCALE
        < _POOR_FIT_RATIO * contributions.sum()
    )
    if has_poor_fit and max_cosine.max() > _REDUNDANCY_COSINE_THRESHOLD:
        centroids.weights[
            np.where(
                max_cosine > _REDUNDANCY_COSINE_THRESHOLD,
                contributions * (1 - max_cosine),
                np.inf,
            ).argmin()
        ] = 0


def _seed_empty_clusters(centroids: Centroids, candidates: list[Vector]) -> None:
    for cluster in np.flatnonzero(~centroids.weights.any(axis=1))[: len(candidates)]:
        terms, weights = candidates.pop(
            _max_similarities(centroids, candidates).argmin()
        )
        centroids.weights[cluster] = _normalize_centroids(
            np.bincount(
                np.searchsorted(centroids.terms, terms), weights, len(centroids.terms)
            )
        )


def assign_clusters(
    vectors: DataFrame, key: str, centroids: Centroids, output_col: str
) -> DataFrame:
    """Return each row's ``key`` and the 1-based index of its nearest centroid as ``output_col``."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(tuple(centroids))
    schema = vectors.select(key, F.lit(None).cast("int").alias(output_col)).schema
    return vectors.select(key, "vector.*").mapInArrow(
        partial(label_clusters, broadcast_centroids, schema.names), schema
    )
