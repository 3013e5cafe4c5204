"""One island of a grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing maps each item to a bin index. Indices are contiguous from 0, and each gene is one bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
INJECTED_BINS, MUTATED_BINS = 6, 3


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings for the given item lengths and bin capacity."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve with elitist selection and return up to `population_size` packings, best first.

        An empty population is seeded with best-fit decreasing, so the result is never worse than
        that baseline. The search stops early once the bin count reaches its lower bound.
        """
        unplaced = np.full(len(self.lengths), UNPLACED)
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        population = {
            self.cost(packing): packing
            for packing in packings or [self.best_fit(unplaced)]
        }
        for _ in range(generations):
            costs = sorted(population)[:population_size]
            if costs[0][0] == lower_bound:
                break
            population = {cost: population[cost] for cost in costs}
            if len(costs) < population_size:
                child = self.best_fit(unplaced, disorder=self.random.uniform(0.1, 1))
            else:
                recipient, donor = self.random.choice(population_size, 2, replace=False)
                child = self.crossover(
                    population[costs[recipient]], population[costs[donor]]
                )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: (bin count, negated sum of squared bin loads).

        Ties favor uneven loads because a nearly empty bin is the easiest to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled donor bins into the recipient.

        Prefers donor bins whose items are in underfilled recipient bins. Recipient bins that would
        duplicate an item are removed, along with a few underfilled bins as a mutation. Displaced
        items are reinserted using best fit.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        gain = np.bincount(
            donor, np.maximum(donor_loads[donor] - recipient_loads[recipient], 0)
        )
        injected = self._draw(
            gain * (donor_loads >= np.median(donor_loads)), INJECTED_BINS
        )[donor]
        removed = self._draw(self.capacity - recipient_loads, MUTATED_BINS)
        removed[recipient[injected]] = True
        child = np.where(
            injected,
            len(recipient_loads) + donor,
            np.where(removed[recipient], UNPLACED, recipient),
        )
        return self.best_fit(child, disorder=self.random.uniform(0, 0.5))

    def best_fit(self, packing: np.ndarray, disorder: float = 0) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, opening new bins as needed.

        `disorder` is the sigma of the log-normal noise that perturbs the sort order.
        """
        placed = packing != UNPLACED
        items = np.flatnonzero(packing == UNPLACED)
        loads = np.bincount(packing[placed], self.lengths[placed]).astype(np.int64)
        packing = packing.copy()
        packing[placed] = (np.cumsum(loads > 0) - 1)[packing[placed]]
        residuals = self.capacity - loads[loads > 0]
        usable = np.flatnonzero(
            residuals >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        n_bins = len(residuals)

        priority = self.lengths[items] * self.random.lognormal(0, disorder, len(items))
        items = items[np.argsort(-priority, kind="stable")]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            position = bisect_left(open_bins, (length,))
            if position < len(open_bins):
                residual, bin_id = open_bins.pop(position)
            else:
                residual = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample 1 to `max_bins` bins by weight, without replacement, and return a boolean mask.

        Bins with zero weight are never selected.
        """
        candidates = np.flatnonzero(weights)
        order = np.argsort(
            self.random.exponential(size=len(candidates)) / weights[candidates]
        )
        selected = np.zeros(len(weights), bool)
        selected[candidates[order[: self.random.integers(1, max_bins + 1)]]] = True
        return selected
