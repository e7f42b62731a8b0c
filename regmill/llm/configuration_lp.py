"""Bin packing with the configuration linear program (Gilmore and Gomory, 1961).

A configuration specifies how many items of each length are packed into one sequence. The LP
minimizes the number of sequences, allowing fractional configurations, subject to covering the
demand for every length. It is solved as a covering problem with multiplicative weights (Young,
2001) and then rounded. Time and memory depend only on the capacity, not on the number of items.

A histogram or demand array holds the item count for each length from 0 to the capacity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from regmill.llm.words import sizes_to_offsets

Configuration = tuple[tuple[int, int], ...]  # (length, count) pairs

_COVERAGE_TOLERANCE = 1e-4
_MAX_FRACTION_PER_ITERATION = 0.7


@dataclass(frozen=True)
class PackingSolver:
    """Bin packing solver that solves and rounds the LP for the remaining items `passes` times.

    Each iteration tries to cover a `step` fraction of the uncovered demand. A length's weight is
    multiplied by the fraction of its demand left uncovered, raised to the power `rate`. Prices
    within about `tolerance` tokens of each other are treated as ties.
    """

    passes: int = 2
    iterations: int = 50
    step: float = 0.35
    rate: float = 0.02
    tolerance: float = 0.1
    seed: int = 0

    def pack(self, histogram: np.ndarray) -> Counter[Configuration]:
        """Pack exactly the items in `histogram` and return the sequence count per configuration."""
        rng = np.random.default_rng(self.seed)
        packing, remaining = Counter(), histogram
        for _ in range(self.passes):
            rounded, remaining = _round_solution(self.relax(remaining, rng), remaining)
            packing += rounded
        return pack_best_fit_decreasing(packing, remaining)

    def relax(
        self, demand: np.ndarray, rng: np.random.Generator
    ) -> dict[Configuration, float]:
        """Return a fractional solution whose coverage approaches the demand from below.

        Lengths that are covered faster than others are down-weighted, so pricing favors the other
        lengths and reserves these for the sequences that need them.
        """
        lengths = np.arange(len(demand))
        uncovered = demand.astype(float)
        weights = np.ones(len(demand))
        solution = defaultdict(float)
        for _ in range(self.iterations):
            is_active = uncovered > _COVERAGE_TOLERANCE * demand
            if not is_active.any():
                break
            items = lengths[is_active]
            prices = items * weights[is_active] / weights[is_active].max()
            columns = self._price(items, prices, uncovered, rng)
            amounts = self.step * uncovered[is_active] * items / columns.sum(axis=1)
            # Scale each column down so that no length exceeds its per-iteration coverage limit.
            max_coverage = _MAX_FRACTION_PER_ITERATION * uncovered[is_active]
            scale = np.ones(len(demand))
            scale[is_active] = (
                max_coverage
                / _compute_coverage(columns, amounts, len(demand))[is_active]
            )
            amounts *= np.minimum(scale[columns].min(axis=1), 1)
            covered = _compute_coverage(columns, amounts, len(demand))[is_active]
            weights[is_active] *= (1 - covered / uncovered[is_active]) ** self.rate
            uncovered[is_active] -= covered
            for configuration, amount in zip(
                _to_configurations(columns), amounts.tolist()
            ):
                solution[configuration] += amount
        return solution

    def _price(
        self,
        items: np.ndarray,
        prices: np.ndarray,
        uncovered: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return each item's highest-priced configuration as a zero-padded row of lengths.

        All items share one knapsack table. Ties are broken at random, weighted by uncovered demand,
        so that the configurations are not all filled with the same few lengths.
        """
        capacity = len(uncovered) - 1
        demand_bias = self.tolerance * np.log(uncovered[items])
        noise = self.tolerance * rng.gumbel(size=2 * len(items))
        shifts = rng.integers(len(items), size=capacity).tolist()
        feasible_counts = np.searchsorted(
            items, np.arange(capacity), side="right"
        ).tolist()
        best_value = np.zeros(capacity)
        last_item = np.zeros(capacity, np.int32)
        for residual in range(items[0], capacity):
            count = feasible_counts[residual]
            shift = shifts[residual]
            values = prices[:count] + best_value[residual - items[:count]]
            best_idx = (
                values + demand_bias[:count] + noise[shift : shift + count]
            ).argmax()
            best_value[residual], last_item[residual] = (
                values[best_idx],
                items[best_idx],
            )
        selected = [items.astype(np.int32)]
        residuals = capacity - items
        while (next_items := last_item[residuals]).any():
            selected.append(next_items)
            residuals = residuals - next_items
        return np.stack(selected, axis=1)


def pack_best_fit_decreasing(
    packing: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add the items in `demand`, longest first, each to the fullest sequence it fits in."""
    capacity = len(demand) - 1
    by_residual: list[list[tuple[Configuration, int]]] = [[] for _ in range(capacity)]
    for configuration, copies in packing.items():
        used = sum(length * count for length, count in configuration)
        by_residual[capacity - used].append((configuration, copies))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining, residual = int(demand[length]), length
        while remaining:
            while residual < capacity and not by_residual[residual]:
                residual += 1
            configuration, copies = (
                by_residual[residual].pop() if residual < capacity else ((), remaining)
            )
            count = min(residual // length, remaining)
            n_updated = min(copies, remaining // count)
            by_residual[residual - count * length].append(
                ((*configuration, (length, count)), n_updated)
            )
            if configuration and n_updated < copies:
                by_residual[residual].append((configuration, copies - n_updated))
            remaining -= count * n_updated
    final_packing = Counter()
    for sequences in by_residual:
        for configuration, copies in sequences:
            final_packing[configuration] += copies
    return final_packing


def _compute_coverage(
    columns: np.ndarray, amounts: np.ndarray, size: int
) -> np.ndarray:
    rows, positions = np.nonzero(columns)
    return np.bincount(columns[rows, positions], amounts[rows], size)


def _to_configurations(columns: np.ndarray) -> list[Configuration]:
    rows, positions = np.nonzero(columns)
    packed_keys, counts = np.unique(
        rows << 32 | columns[rows, positions], return_counts=True
    )
    pairs = list(zip((packed_keys & 0xFFFFFFFF).tolist(), counts.tolist()))
    bounds = sizes_to_offsets(np.bincount(packed_keys >> 32)).tolist()
    return [tuple(reversed(pairs[start:end])) for start, end in pairwise(bounds)]


def _round_solution(
    solution: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Return an integer packing that does not exceed the demand, and the remaining demand.

    Sorting makes similar configurations adjacent, and each fractional part carries to the next.
    """
    packing = Counter()
    remaining = demand.tolist()
    carry = 0.5

    def fullest_first_key(configuration: Configuration) -> tuple:
        return (
            -sum(length * count for length, count in configuration),
            -configuration[0][0],
        )

    for configuration in sorted(solution, key=fullest_first_key):
        target_copies, carry = divmod(carry + solution[configuration], 1)
        available = (remaining[length] // count for length, count in configuration)
        if target_copies and (copies := min(int(target_copies), *available)):
            packing[configuration] = copies
            for length, count in configuration:
                remaining[length] -= count * copies
    return packing, np.array(remaining)
