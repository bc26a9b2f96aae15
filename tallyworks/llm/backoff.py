"""Katz backoff (Katz, 1987) estimation and scoring for a single shard of n-grams.

N-grams are stored as one column per word position, holding zero-based word ids local to the shard. An n-gram is looked
up in two steps: first by its context, then by the context index combined with its last word.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import (
    Columns,
    find_sorted,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_CHUNK_ROWS = 2**18


def pack_index_columns(columns: Columns) -> np.ndarray:
    """Pack one or two columns of shard-local indices into a single int64 key per row."""
    first = columns[0].astype(np.int64)
    return first << 32 | columns[1] if len(columns) > 1 else first


def good_turing_discounts(count_frequencies: Mapping[int, int]) -> np.ndarray:
    """Compute discount factors for counts 0 to ``MAX_DISCOUNTED_COUNT + 1`` from the number of n-grams per count.

    Low counts are discounted by the Good-Turing estimate of the unseen probability mass. If the frequencies are too
    irregular to give factors in (0, 1], the cutoff is lowered. The final fallback halves singleton counts only.
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    n = np.array(
        [count_frequencies.get(count, 0) for count in range(len(discounts))], np.float64
    )
    for k in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, k + 1)
        if n[1 : k + 2].all() and (cutoff_ratio := (k + 1) * n[k + 1] / n[1]) < 1:
            factors = (
                (counts + 1) * n[counts + 1] / (counts * n[counts]) - cutoff_ratio
            ) / (1 - cutoff_ratio)
            if ((factors > 0) & (factors <= 1)).all():
                discounts[counts] = factors
                return discounts
    discounts[1] = 0.5
    return discounts


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Multiply each count by its discount factor."""
    return counts * discounts.take(counts, mode="clip")


class UnigramModel(NamedTuple):
    """Base case of the backoff recursion, with a nonzero probability for every word."""

    by_word: np.ndarray

    def probabilities(
        self, ngrams: Columns, normalisers: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's probability, divided by its entry in ``normalisers`` if provided."""
        return self.by_word[ngrams[0]] / (
            1 if normalisers is None else normalisers[ngrams[0]]
        )


class BackoffLevel(NamedTuple):
    """One n-gram order: sorted ``grams`` and their ``counts``, plus per-context ``totals`` and backoff ``weights``."""

    lower: BackoffLevel | UnigramModel
    discounts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    weights: np.ndarray

    @classmethod
    def estimate(
        cls,
        lower: BackoffLevel | UnigramModel,
        discounts: np.ndarray,
        ngrams: Columns,
        counts: np.ndarray,
        totals: np.ndarray,
    ) -> BackoffLevel:
        """Estimate backoff weights so that each context's probabilities sum to exactly one.

        ``ngrams`` must be sorted and include every n-gram of each context; ``totals`` holds the context counts.
        If discounting leaves a context no mass for unseen words, its total is incremented to avoid zero probabilities.
        """
        contexts = pack_index_columns(ngrams[:-1])
        offsets = run_offsets(contexts)
        contexts = contexts[offsets[:-1]]
        leftover_mass = totals - row_sums(apply_discounts(counts, discounts), offsets)
        totals = totals + (leftover_mass <= 0)
        weights = np.where(leftover_mass > 0, leftover_mass, 1)
        weights /= totals
        weights /= 1 - row_sums(lower.probabilities(ngrams[1:]), offsets)
        keys = pack_index_columns(
            [lengths_to_row_indices(np.diff(offsets)), ngrams[-1]]
        )
        return cls(lower, discounts, keys, counts, contexts, totals, weights)

    def probabilities(
        self, ngrams: Columns, normalisers: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last word.

        Seen n-grams use their discounted relative frequency; unseen ones use the lower-order probability times the
        backoff weight. If ``normalisers`` is provided, each probability is divided by the last word's entry in it.
        """
        result = np.empty(len(ngrams[0]))
        for start in range(0, len(result), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            result[chunk] = self._looked_up(
                [word_ids[chunk] for word_ids in ngrams], normalisers
            )
        return result

    def _looked_up(self, ngrams: Columns, normalisers: np.ndarray | None) -> np.ndarray:
        # Sort the lookup keys to improve cache locality in the binary searches.
        order = np.argsort(pack_index_columns(ngrams[:2]))
        ngrams = [word_ids[order] for word_ids in ngrams]
        context_found, context_indices = find_sorted(
            self.contexts, pack_index_columns(ngrams[:-1])
        )
        ngram_found, ngram_indices = find_sorted(
            self.grams, pack_index_columns([context_indices, ngrams[-1][context_found]])
        )
        seen = np.zeros(len(order), bool)
        seen[context_found] = ngram_found
        result = np.ones(len(order))
        result[context_found] = self.weights[context_indices]
        result[seen] = (
            apply_discounts(self.counts[ngram_indices], self.discounts)
            / self.totals[context_indices[ngram_found]]
        )
        if normalisers is not None:
            result[seen] /= normalisers[ngrams[-1][seen]]
        result[~seen] *= self.lower.probabilities(
            [word_ids[~seen] for word_ids in ngrams[1:]], normalisers
        )
        result[order] = result.copy()
        return result
