"""Range self-join over one task's low-dimensional points: a k-d tree finds candidate pairs, predicates filter them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 128
_STRIP_ROWS = 4096
# At or above this density (e.g. in a near-duplicate cluster), evaluating all pairs is faster than gathering candidates.
_DENSITY_THRESHOLD = 0.03

# Maps left and right row indices to a boolean mask. Inputs are equal-length 1-D arrays, or a column and a row vector.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CandidatePairs(NamedTuple):
    """Pairs of ``left`` and ``right`` row indices masked by ``alive``: a matrix when dense, otherwise flat arrays."""

    left: np.ndarray
    right: np.ndarray
    alive: np.ndarray

    @property
    def is_dense(self) -> bool:
        """Whether the pairs are dense enough to evaluate as a matrix."""
        return (
            self.alive.ndim == 2
            and np.count_nonzero(self.alive) >= _DENSITY_THRESHOLD * self.alive.size
        )

    def listed(self) -> CandidatePairs:
        """Return the same pairs as flat index arrays."""
        indices = np.unravel_index(np.flatnonzero(self.alive), self.alive.shape)
        return CandidatePairs(
            self.left.ravel()[indices[0]],
            self.right[indices[-1]],
            np.ones(len(indices[0]), bool),
        )

    def passing(self, predicates: list[PairPredicate]) -> CandidatePairs:
        """Return the pairs that satisfy all predicates, as flat index arrays.

        Sparse candidates mostly fail the last predicate, so for them the predicates run in reverse order.
        """
        pairs = self
        for predicate in predicates if self.is_dense else reversed(predicates):
            if not pairs.is_dense:
                pairs = pairs.listed()
            if not pairs.alive.size:
                return pairs
            pairs = pairs._replace(
                alive=pairs.alive & predicate(pairs.left, pairs.right)
            )
        return pairs.listed()


def pair_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair, with indices shaped as for a ``PairPredicate``."""
    return (
        vectors[left[:, 0]] @ vectors[right].T
        if left.ndim == 2
        else np.einsum("ij,ij->i", vectors[left], vectors[right])
    )


def range_join(points: np.ndarray, max_sq_distance: int) -> Iterator[CandidatePairs]:
    """Yield each pair of ``points`` within squared distance ``max_sq_distance`` once, in chunks of bounded size.

    The result is exact for integer coordinates, provided their dtype can represent every squared distance.
    """
    sq_norms = np.square(points).sum(axis=1)
    probes = np.column_stack([-2 * points, np.ones_like(sq_norms)])
    targets = np.column_stack([points, sq_norms])
    indices = np.arange(len(points))
    for leaf, neighbours in _split_into_leaves(
        np.ascontiguousarray(points.T), max_sq_distance, indices, indices[:0]
    ):
        candidates = np.append(leaf, neighbours)
        for start in range(0, len(candidates), _STRIP_ROWS):
            strip = candidates[start : start + _STRIP_ROWS]
            in_range = (
                probes[leaf] @ targets.take(strip, axis=0).T
                <= max_sq_distance - sq_norms[leaf, None]
            )
            if start == 0:
                in_range[:, : len(leaf)] &= ~np.tri(len(leaf), dtype=bool)
            yield CandidatePairs(leaf[:, None], strip, in_range)


def _split_into_leaves(
    coords: np.ndarray,
    max_sq_distance: int,
    indices: np.ndarray,
    neighbours: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``indices`` into k-d tree leaves, yielding each with the earlier leaves' points near its bounding box."""
    node_coords = coords.take(indices, axis=1)
    neighbour_coords = coords.take(neighbours, axis=1)
    deltas = neighbour_coords - neighbour_coords.clip(
        node_coords.min(axis=1, keepdims=True), node_coords.max(axis=1, keepdims=True)
    )
    neighbours = neighbours.compress(
        np.einsum("ij,ij->j", deltas, deltas) <= max_sq_distance
    )
    if len(indices) <= _LEAF_ROWS:
        yield indices, neighbours
        return
    split_values = node_coords[node_coords.var(axis=1).argmax()]
    middle = len(indices) // 2
    lower, upper = np.split(indices[np.argpartition(split_values, middle)], [middle])
    yield from _split_into_leaves(coords, max_sq_distance, lower, neighbours)
    yield from _split_into_leaves(
        coords, max_sq_distance, upper, np.append(neighbours, lower)
    )
