"""NumPy kernels that run inside Spark tasks on size-bounded blocks of rows.

This module is pickled by value, so the package does not need to be installed on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Count triples in tiles of this many first items by this many third items, regardless of item cardinality.
STRIP_ITEMS = 512

CountChunks = Iterator[tuple[int, int, np.ndarray]]


def _count_pairs_by_second_item(
    is_second: np.ndarray, codes: np.ndarray, earlier: np.ndarray
) -> CountChunks:
    """Count pairs ending at the lines flagged by ``is_second``, as a column vector indexed by first item."""
    counts = earlier * is_second.sum()
    np.add.at(counts, codes, is_second.sum() - is_second.cumsum())
    yield 0, 0, counts[:, None]


def _count_triples_by_middle_item(
    is_second: np.ndarray, codes: np.ndarray, earlier: np.ndarray, total: np.ndarray
) -> CountChunks:
    """Count triples whose middle line is flagged by ``is_second``, as a matrix indexed by first and third item.

    Each flagged line contributes the first item's preceding count times the third item's following count.
    The matrix is yielded in tiles, each with its first-item and third-item offsets.
    """
    num_matches = int(is_second.sum())
    segment_ids = is_second.cumsum()
    second = codes[is_second.argmax()]

    def count_before_and_after(start: int) -> tuple[np.ndarray, np.ndarray]:
        items = np.arange(start, min(start + STRIP_ITEMS, len(total)))
        flat_indices = (segment_ids * len(items) + codes - start)[
            (codes >= start) & (codes <= items[-1])
        ]
        segment_counts = np.bincount(
            flat_indices, minlength=(num_matches + 1) * len(items)
        ).reshape(num_matches + 1, -1)
        before = earlier[items] + segment_counts[:-1].cumsum(axis=0)
        return before, total[items] - before - (items == second)

    for first_start, third_start in product(
        range(0, len(total), STRIP_ITEMS), repeat=2
    ):
        before, after = count_before_and_after(first_start)
        after = (
            after
            if first_start == third_start
            else count_before_and_after(third_start)[1]
        )
        if int(before.max()) * int(after.max()) * num_matches >= 2**63:
            raise OverflowError("A basket has more triples than 64 bits can count")
        yield first_start, third_start, before.T @ after


def count_block_combinations(
    batches: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """For each block of a large basket, count the ordered pairs or triples whose second line is in that block.

    Each input row holds the block's ordered ``items``, the basket's distinct item ``names``, and their
    line counts in ``earlier`` blocks and in ``total``.
    """
    for block in (row for batch in batches for row in batch.itertuples()):
        codes = pd.Index(block.names).get_indexer(block.items)
        for second in np.unique(codes):
            if size == 2:
                chunks = _count_pairs_by_second_item(
                    codes == second, codes, block.earlier
                )
            else:
                chunks = _count_triples_by_middle_item(
                    codes == second, codes, block.earlier, block.total
                )
            for first_start, third_start, counts in chunks:
                first, third = np.nonzero(counts)
                item_indices = (
                    first_start + first,
                    np.full_like(first, second),
                    third_start + third,
                )[:size]
                item_columns = {
                    f"item_{position}": block.names[indices]
                    for position, indices in enumerate(item_indices, 1)
                }
                yield pd.DataFrame(
                    {**item_columns, "occurrences": counts[first, third]}
                )


def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in the edge list ``(a, b)`` with the lowest node ID in its connected component."""
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    a, b = node_indices.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def sample_block_draw_counts(
    block: int, block_rows: int, rows: int, resamples: int, seed: int
) -> np.ndarray:
    """Sample how many of each bootstrap resample's ``rows`` draws fall in the given block.

    The block range is repeatedly bisected, with draws split binomially between the halves, until only this
    block remains. Each split is seeded by its range, so all tasks agree without coordination.
    """
    low, high = 0, -(-rows // block_rows)
    draws = np.full(resamples, rows)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (
            (middle - low)
            * block_rows
            / (min(high * block_rows, rows) - low * block_rows)
        )
        lower_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, lower_fraction
        )
        low, high, draws = (
            (low, middle, lower_draws)
            if block < middle
            else (middle, high, draws - lower_draws)
        )
    return draws


def resample_block(
    points: pd.DataFrame, by: list[str], block_rows: int, resamples: int, seed: int
) -> pd.DataFrame:
    """Compute one block's partial sums for the least-squares fit of each bootstrap resample."""
    block = int(points["block"].iloc[0])
    rows = int(points["n"].iloc[0])
    x, y = points.sort_values("row_no")[["x", "y"]].to_numpy().T
    terms = np.stack([np.ones_like(x), x, y, x * x, x * y])
    rng = np.random.default_rng([seed, block, block + 1])
    partial_sums = []
    for resample, draws in enumerate(
        sample_block_draw_counts(block, block_rows, rows, resamples, seed)
    ):
        if draws:
            sample_indices = rng.integers(len(x), size=draws)
            sums = (terms * np.bincount(sample_indices, minlength=len(x))).sum(axis=1)
            partial_sums.append(
                (
                    resample,
                    block,
                    x[sample_indices.min()],
                    x[sample_indices.max()],
                    sums,
                )
            )
    result = pd.DataFrame(
        partial_sums, columns=["resample", "block", "x_min", "x_max", "sums"]
    )
    return result.assign(**{key: points[key].iloc[0] for key in by})


class Centroids(NamedTuple):
    """Cluster centroids, stored as one row of ``weights`` per cluster over the sorted union of their ``terms``."""

    terms: np.ndarray
    weights: np.ndarray

    def similarities(
        self, terms: np.ndarray, weights: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each centroid's dot product with the non-empty sparse rows starting at ``row_offsets``."""
        term_indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        matched_weights = np.where(
            self.terms[term_indices] == terms, weights, 0
        ).astype(np.int64)
        return np.stack(
            [
                np.add.reduceat(centroid[term_indices] * matched_weights, row_offsets)
                for centroid in self.weights
            ]
        )


def _compute_batch_similarities(
    centroids: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return a batch's flattened terms and weights, term count per row, and centroid similarities."""
    terms, weights = (batch[name].flatten().to_numpy() for name in ("terms", "weights"))
    lengths = batch["terms"].value_lengths().to_numpy()
    return (
        terms,
        weights,
        lengths,
        Centroids(*centroids.value).similarities(
            terms, weights, lengths.cumsum() - lengths
        ),
    )


def tally_clusters(
    centroids: Broadcast, dimensions: int, lots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum term weights over each cluster's rows, keyed by the slot ``cluster * dimensions + term``.

    Rows are also bucketed by ``draw`` modulo ``lots``. Each negative slot holds a bucket's row count and
    the row in that bucket least similar to its nearest centroid.
    """
    for batch in batches:
        terms, weights, lengths, similarities = _compute_batch_similarities(
            centroids, batch
        )
        max_similarity = similarities.max(axis=0)
        draws = batch["draw"].to_numpy()
        is_assigned = np.repeat(max_similarity > 0, lengths)
        slot_indices = (
            np.repeat(similarities.argmax(axis=0), lengths) * dimensions + terms
        )[is_assigned]
        slots, slot_indices = np.unique(slot_indices, return_inverse=True)
        similarity_order = np.lexsort((draws, -max_similarity))[::-1]
        buckets, first_indices, bucket_sizes = np.unique(
            draws[similarity_order] % lots, return_index=True, return_counts=True
        )
        outlier_columns = {
            "misfit": pa.array(-max_similarity),
            **{name: batch[name] for name in ("draw", "terms", "weights")},
        }
        outlier_indices = pa.concat_arrays(
            [
                pa.array(similarity_order[first_indices]),
                pa.nulls(len(slots), pa.int64()),
            ]
        )
        sums = np.append(
            bucket_sizes, np.bincount(slot_indices, weights[is_assigned])
        ).astype(np.int64)
        totals = {"slot": np.append(-1 - buckets, slots), "weight": sums}
        yield pa.record_batch(
            totals
            | {
                name: column.take(outlier_indices)
                for name, column in outlier_columns.items()
            }
        )


def label_clusters(
    centroids: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's first column with the 1-based index of its nearest centroid."""
    for batch in batches:
        yield pa.record_batch(
            [
                batch[0],
                _compute_batch_similarities(centroids, batch)[-1]
                .argmax(axis=0)
                .astype(np.int32)
                + 1,
            ],
            names,
        )
