"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing is an array mapping each item to its bin, but crossover and mutation act on whole bins.
See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", Journal of Heuristics, 1996.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 8
_MAX_ELIMINATED_BINS = 4


class Island:
    """Evolves a population of packings for items with sizes between 1 and `capacity`."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        volume_lower_bound = -(-self._sizes.sum() // capacity)
        self._fewest_bins = max(
            volume_lower_bound, np.count_nonzero(2 * self._sizes > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        The tie-breaker favours fuller bins, which leave other bins closer to empty.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def evolve(
        self, packings: Sequence[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve `packings` and return the top `population_size` results, best first.

        An undersized population is first filled with new initial packings. The search stops early
        once it reaches the lower bound on the bin count.
        """
        population = {self.cost(packing): packing for packing in packings}
        n_initial = max(population_size - len(packings), 0)
        for step in range(n_initial + n_children):
            ranked_costs = sorted(population)[:population_size]
            if ranked_costs and ranked_costs[0][0] == self._fewest_bins:
                break
            population = {cost: population[cost] for cost in ranked_costs}
            if step < n_initial:
                child = self._found(noise=0.03 * step)
            else:
                # Choose each parent by binary tournament selection.
                parent_ranks = self._random.integers(
                    len(ranked_costs), size=(2, 2)
                ).min(axis=1)
                child = self.mutate(
                    self.cross(
                        *(population[ranked_costs[rank]] for rank in parent_ranks)
                    )
                )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by injecting well-filled donor bins into the receiver.

        Receiver bins that overlap the injected bins are removed and their other items reinserted.
        Selection favours donor bins whose items are in underfilled receiver bins.
        """
        donor_loads = self._loads(donor)
        receiver_loads = self._loads(receiver)
        min_receiver_loads = np.full(len(donor_loads), self._capacity)
        np.minimum.at(min_receiver_loads, donor, receiver_loads[receiver])
        weights = (donor_loads >= np.median(donor_loads)) * (
            np.maximum(donor_loads - min_receiver_loads, 0) + 1
        )
        is_injected = self._draw(weights, _MAX_INJECTED_BINS)[donor]
        has_overlap = np.zeros(len(receiver_loads), bool)
        has_overlap[receiver[is_injected]] = True
        child = np.where(has_overlap[receiver], _UNASSIGNED, receiver)
        child[is_injected] = donor[is_injected] + len(receiver_loads)
        return self._refit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few random bins, favouring emptier ones, and reinsert their items."""
        is_eliminated = self._draw(
            self._capacity - self._loads(packing), _MAX_ELIMINATED_BINS
        )
        return self._refit(np.where(is_eliminated[packing], _UNASSIGNED, packing))

    def _found(self, noise: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, with the order perturbed by `noise`."""
        sort_keys = self._sizes * self._random.lognormal(0, noise, len(self._sizes))
        return self._best_fit(
            np.full(len(sort_keys), _UNASSIGNED), np.argsort(-sort_keys, kind="stable")
        )

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of 1 to `max_samples` indices, sampled by weight without replacement."""
        sort_keys = weights / self._random.exponential(size=len(weights))
        mask = np.zeros(len(weights), bool)
        mask[np.argsort(-sort_keys)[: self._random.integers(1, max_samples + 1)]] = True
        return mask

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._sizes)[1:].astype(np.int64)

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items, first swapping out smaller items where that improves a bin."""
        is_assigned = packing != _UNASSIGNED
        packing[is_assigned] = (np.cumsum(self._loads(packing) > 0) - 1)[
            packing[is_assigned]
        ]
        free_space = self._capacity - self._loads(packing)
        swap_candidates = np.flatnonzero(is_assigned)[
            free_space[packing[is_assigned]] > 0
        ]
        bins = packing[swap_candidates]
        sizes = self._sizes[swap_candidates]
        for item in self._loose(packing) if len(swap_candidates) else ():
            gains = self._sizes[item] - sizes
            gains[gains > free_space[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                packing[item], packing[swap_candidates[best]] = bins[best], _UNASSIGNED
                free_space[bins[best]] -= gains[best]
                swap_candidates[best], sizes[best] = item, self._sizes[item]
        return self._best_fit(packing, self._loose(packing))

    def _loose(self, packing: np.ndarray) -> np.ndarray:
        """Return the unassigned items, largest first."""
        items = np.flatnonzero(packing == _UNASSIGNED)
        return items[np.argsort(-self._sizes[items], kind="stable")]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self._capacity - self._loads(packing)
        n_bins = len(free_space)
        open_bins = sorted(
            zip(
                free_space[free_space > 0].tolist(),
                np.flatnonzero(free_space).tolist(),
                strict=True,
            )
        )
        for item, size in zip(items.tolist(), self._sizes[items].tolist(), strict=True):
            index = bisect_left(open_bins, (size, 0))
            if index == len(open_bins):
                remaining = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            else:
                remaining, bin_id = open_bins.pop(index)
            packing[item] = bin_id
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        return packing
