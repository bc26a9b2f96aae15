"""A suffix array over one shard's words, with vectorized search for batches of patterns."""

from __future__ import annotations

import numpy as np

from tallyworks.llm.arrays import run_offsets

# Matches are extended one word at a time up to this length, then by comparing whole slices.
_STEPWISE_WORDS = 24


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    The last symbol must be unique, and all symbol values must be bounded by the array length.
    Uses prefix doubling, re-sorting only the groups that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64)
    depth = 1
    while len(tied):
        keys, suffixes = _sort_by_key(keys, order[tied], size.bit_length())
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        order[tied], ranks[suffixes] = suffixes, np.repeat(
            tied[group_offsets[:-1]], group_sizes
        )
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return order


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packing each into one integer if it fits, as sort is several times faster than argsort."""
    if int(keys.max()).bit_length() + value_bits < 64:
        packed = np.sort(keys << value_bits | values)
        return packed >> value_bits, packed & (1 << value_bits) - 1
    order = np.argsort(keys)
    return keys[order], values[order]


class SuffixArray:
    """A suffix array over ``symbols``. Each search pattern is a slice ``query[start : start + length]``."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = sort_suffixes(symbols)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest matching prefix, which is found next to its insertion point."""
        insertion_points = self._bisect(query, starts, lengths, past_equal=False)
        neighbours = (
            self.order.take(indices, mode="clip")
            for indices in (insertion_points - 1, insertion_points)
        )
        return np.maximum(
            *(
                self._common_lengths(query, starts, lengths, suffixes)
                for suffixes in neighbours
            )
        )

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``low`` and ``high`` for each pattern, such that ``order[low:high]`` holds exactly its occurrences."""
        low = self._bisect(query, starts, lengths, past_equal=False)
        return low, self._bisect(query, starts, lengths, past_equal=True)

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffixes = self.order[middle]
            lcp = self._common_lengths(query, starts[active], lengths[active], suffixes)
            is_smaller = self.symbols[suffixes + lcp] < query.take(
                starts[active] + lcp, mode="clip"
            )
            go_right = np.where(lcp == lengths[active], past_equal, is_smaller)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low

    def _common_lengths(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        suffixes: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and its corresponding suffix."""
        lcp = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for depth in range(_STEPWISE_WORDS):
            active = active[lengths[active] > depth]
            active = active[
                query[starts[active] + depth] == self.symbols[suffixes[active] + depth]
            ]
            if not len(active):
                return lcp
            lcp[active] += 1

        # All suffixes of a long duplicated passage have the same shift from the query, so they share one comparison.
        active = active[np.argsort((suffixes - starts)[active])]
        for shift_group in np.split(
            active, run_offsets((suffixes - starts)[active])[1:-1]
        ):
            group_starts = starts[shift_group]
            shift = suffixes[shift_group[0]] - starts[shift_group[0]]
            start = group_starts.min()
            stop = min(
                (group_starts + lengths[shift_group]).max(), len(self.symbols) - shift
            )
            is_mismatch = (
                query[start:stop] != self.symbols[start + shift : stop + shift]
            )
            match_ends = np.append(start + np.flatnonzero(is_mismatch), stop)
            lcp[shift_group] = np.minimum(
                match_ends[np.searchsorted(match_ends, group_starts)] - group_starts,
                lengths[shift_group],
            )
        return lcp
