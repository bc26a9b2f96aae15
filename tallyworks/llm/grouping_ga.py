"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A genome maps each item to a bin, with bins numbered consecutively from 0. Its genes are whole bins: crossover and
mutation add and remove bins, and the displaced items are reinserted using best fit.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1

_MAX_INJECTED_BINS = 12
_EMPTIEST_BINS_TO_REMOVE = 2
_OTHER_BINS_TO_REMOVE = 10


class GeneticOperators:
    """Genetic operators for packing items of the given ``lengths``, which must not exceed ``capacity``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()), 1
        )

    def loads(self, genome: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        is_assigned = genome != UNASSIGNED
        return np.bincount(genome[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )

    def cost(self, genome: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio. Ties favour uneven loads, which improve more easily."""
        loads = self.loads(genome)
        return len(loads) - float(np.mean((loads / self.capacity) ** 2))

    def founder(self, exact_fit_fraction: float) -> np.ndarray:
        """Build an initial genome: about ``exact_fit_fraction`` of items open a bin that one or two others fill exactly.

        The remaining items are assigned by best fit, so a fraction of zero gives best-fit decreasing.
        """
        genome = np.full(len(self.lengths), UNASSIGNED)
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        items_by_length: list[list[int]] = [[] for _ in length_counts]
        for item in self.random.permutation(len(genome)).tolist():
            items_by_length[self.lengths[item]].append(item)
        seed_lengths = np.sort(
            self.lengths[self.random.random(len(genome)) < exact_fit_fraction]
        )[::-1]
        for bin_id, length in enumerate(seed_lengths.tolist()):
            if length_counts[length]:
                length_counts[length] -= 1
                filler_lengths = self._fillers(length_counts, self.capacity - length)
                length_counts[length] += 1
                for item_length in [length, *filler_lengths] if filler_lengths else []:
                    genome[items_by_length[item_length].pop()] = bin_id
                    length_counts[item_length] -= 1
        return self._best_fit(_renumber_bins(genome))

    @staticmethod
    def _fillers(length_counts: np.ndarray, free_space: int) -> list[int]:
        """Find one or two available lengths summing to ``free_space``. Avoid short items, as they fit anywhere."""
        if length_counts[free_space]:
            return [free_space]
        if free_space % 2 == 0 and length_counts[free_space // 2] > 1:
            return [free_space // 2] * 2
        half = (free_space + 1) // 2
        shorter_lengths = np.flatnonzero(
            length_counts[:half] * length_counts[free_space : free_space - half : -1]
        )
        return (
            [shorter_lengths[-1], free_space - shorter_lengths[-1]]
            if len(shorter_lengths)
            else []
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` and remove the ``receiver`` bins that contain the same items.

        Selection favours donor bins with the largest load gain over the ``receiver`` bin of one of their items.
        """
        donor_loads = self.loads(donor)
        receiver_loads = self.loads(receiver)
        gain = np.zeros(len(donor_loads), np.int64)
        np.maximum.at(gain, donor, donor_loads[donor] - receiver_loads[receiver])
        scores = (
            (donor_loads >= np.median(donor_loads))
            * np.log(2 + gain)
            * self.random.random(len(gain))
        )
        injected = np.isin(
            donor,
            np.argsort(-scores)[: self.random.integers(1, _MAX_INJECTED_BINS + 1)],
        )
        child = np.where(np.isin(receiver, receiver[injected]), UNASSIGNED, receiver)
        child[injected] = donor[injected] + len(receiver_loads)
        return _renumber_bins(child)

    def mutate(self, genome: np.ndarray) -> np.ndarray:
        """Remove the emptiest bins and a random sample of non-full bins, leaving their items unassigned."""
        loads = self.loads(genome)
        emptiest_bins = np.argsort(loads, kind="stable")[:_EMPTIEST_BINS_TO_REMOVE]
        sampled_bins = self.random.permutation(np.flatnonzero(loads < self.capacity))[
            :_OTHER_BINS_TO_REMOVE
        ]
        return _renumber_bins(
            np.where(
                np.isin(genome, np.append(emptiest_bins, sampled_bins)),
                UNASSIGNED,
                genome,
            )
        )

    def repair(self, genome: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items, first swapping each for a shorter item if that fills the bin exactly."""
        genome = genome.copy()
        free_space = np.append(self.capacity - self.loads(genome), 0)[genome]
        exact_fit_lengths = np.where(free_space > 0, self.lengths + free_space, -1)
        displaced = [
            (-self.lengths[item], item) for item in np.flatnonzero(genome == UNASSIGNED)
        ]
        heapq.heapify(displaced)
        while displaced:
            _, item = heapq.heappop(displaced)
            shorter_item = (exact_fit_lengths == self.lengths[item]).argmax()
            if exact_fit_lengths[shorter_item] == self.lengths[item]:
                exact_fit_lengths[genome == genome[shorter_item]] = -1
                genome[item], genome[shorter_item] = genome[shorter_item], UNASSIGNED
                heapq.heappush(displaced, (-self.lengths[shorter_item], shorter_item))
        return self._best_fit(genome)

    def _best_fit(self, genome: np.ndarray) -> np.ndarray:
        """Apply best-fit decreasing: place each unassigned item, longest first, in the fullest bin it fits."""
        loads = self.loads(genome)
        open_bins = np.flatnonzero(loads < self.capacity)
        bins_by_free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins, assignments = len(loads), []
        items = np.flatnonzero(genome == UNASSIGNED)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        for length in self.lengths[items].tolist():
            index = bisect_left(bins_by_free_space, (length,))
            if index < len(bins_by_free_space):
                free_space, bin_id = bins_by_free_space.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            insort(bins_by_free_space, (free_space - length, bin_id))
        genome[items] = assignments
        return genome

    def evolve(
        self, genomes: list[np.ndarray], size: int, n_offspring: int
    ) -> list[tuple[float, np.ndarray]]:
        """Generate up to ``n_offspring`` children and return the ``size`` best (cost, genome) pairs, best first.

        Parents are chosen by binary tournament selection, and a child replaces the worst genome, so the best is always
        retained. Stops early once the bin count reaches its lower bound.
        """
        population = {self.cost(genome): genome for genome in genomes}
        for _ in range(n_offspring):
            costs = sorted(population)[:size]
            if costs[0] <= self.fewest_bins:
                break
            population = {cost: population[cost] for cost in costs}
            receiver, donor = (
                population[costs[rank]]
                for rank in self.random.integers(len(costs), size=(2, 2)).min(1)
            )
            child = self.repair(self.mutate(self.crossover(receiver, donor)))
            population.setdefault(self.cost(child), child)
        return [(cost, population[cost]) for cost in sorted(population)[:size]]


def _renumber_bins(genome: np.ndarray) -> np.ndarray:
    """Renumber the bins consecutively from 0 without changing the packing."""
    is_used = np.bincount(genome[genome != UNASSIGNED]) > 0
    return np.append(np.cumsum(is_used) - 1, UNASSIGNED)[genome]
