"""Bin packing over a length histogram, using the configuration linear program (LP) of Gilmore and Gomory (1961).

A configuration specifies how many chunks of each length share a sequence. The LP chooses how often to
use each configuration so that all chunks fit into as few sequences as possible. Its size depends only
on the sequence capacity, not on the number of chunks.
"""

from collections import Counter

import numpy as np

# (length, copies) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]
Plan = Counter[Configuration]

PRICING_ROUNDS = 45
UPDATES_PER_PRICING = 40
PRICE_LEARNING_RATE = 0.025
# A configuration is added if its value exceeds the cost of a sequence by more than MIN_GAIN.
# Its initial usage is ENTRY_SHARE of the maximum that its scarcest length allows.
MIN_GAIN, ENTRY_SHARE = 0.005, 0.02


def plan_sequences(counts: np.ndarray) -> Plan:
    """Return usage counts per configuration that provide exactly ``counts[n]`` slots of each length n.

    The capacity is ``len(counts) - 1``. The fractional solution is rounded down, and the remaining
    chunks are packed with best-fit decreasing.
    """
    plan, remaining = Plan(), counts.astype(np.int64)
    for configuration, weight in sorted(
        solve_fractional(counts).items(), key=lambda item: -item[1]
    ):
        uses = int(
            min(
                weight + 0.05,
                *(remaining[length] // copies for length, copies in configuration)
            )
        )
        plan[configuration] += uses
        for length, copies in configuration:
            remaining[length] -= uses * copies
    return fill_best_fit(+plan, remaining)


def solve_fractional(counts: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation using multiplicative weights and column generation.

    Each length has a dual price, scaled up when it has too few slots and down when it has too many.
    Each configuration's usage is multiplied by the total price of its chunks, which is 1 at the optimum.
    A knapsack subproblem then finds configurations whose value exceeds the cost of a sequence. A greedy
    packing provides the initial feasible solution.
    """
    capacity = len(counts) - 1
    prices = np.where(counts > 0, np.arange(capacity + 1) / capacity, 0)
    usage = dict(fill_best_fit(Plan(), counts))
    for iteration in range(PRICING_ROUNDS if usage else 0):
        for configuration in (
            _find_improving_configurations(prices)
            if iteration < PRICING_ROUNDS * 2 // 3
            else ()
        ):
            max_uses = min(counts[length] / copies for length, copies in configuration)
            usage.setdefault(configuration, ENTRY_SHARE * max_uses)
        usage, prices = _update_weights(usage, prices, counts)
    return usage


def fill_best_fit(plan: Plan, counts: np.ndarray) -> Plan:
    """Return ``plan`` extended with slots for the chunks in ``counts``, using best-fit decreasing."""
    capacity = len(counts) - 1
    bins_by_space = [[] for _ in range(capacity)] + [[((), int(counts.sum()))]]
    for configuration, uses in plan.items():
        bins_by_space[
            capacity - sum(length * copies for length, copies in configuration)
        ].append((configuration, uses))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            configuration, available = bins_by_space[free_space].pop()
            copies = min(free_space // length, remaining)
            uses = min(available, remaining // copies)
            if uses < available:
                bins_by_space[free_space].append((configuration, available - uses))
            bins_by_space[free_space - copies * length].append(
                (_extend_configuration(configuration, length, copies), uses)
            )
            remaining -= uses * copies
    filled_plan = Plan()
    for groups in bins_by_space[:capacity]:
        for configuration, uses in groups:
            filled_plan[configuration] += uses
    return filled_plan


def _update_weights(
    usage: dict[Configuration, float], prices: np.ndarray, counts: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply multiplicative updates to usage and dual prices, then prune configurations with negligible usage."""
    columns, lengths, copies = np.array(
        [(i, *entry) for i, entries in enumerate(usage) for entry in entries]
    ).T.copy()
    weights = np.fromiter(usage.values(), float)
    min_prices = 1e-4 * (counts > 0) / len(counts)
    for _ in range(UPDATES_PER_PRICING):
        slots = np.bincount(lengths, copies * weights[columns], len(counts))
        demand_ratio = counts / np.maximum(slots, 1e-9)
        weights *= np.bincount(columns, copies * (prices * demand_ratio)[lengths])
        prices = np.clip(
            prices * np.clip(demand_ratio, 0.5, 2) ** PRICE_LEARNING_RATE, min_prices, 1
        )
    is_active = np.bincount(columns, copies * weights[columns] / counts[lengths]) > 1e-4
    return {
        entries: weight
        for entries, weight, keep in zip(usage, weights.tolist(), is_active)
        if keep
    }, prices


def _find_improving_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length, if its value exceeds ``1 + MIN_GAIN``.

    A single unbounded knapsack pass finds the best configuration for every capacity, so it covers all lengths.
    """
    capacity = len(prices) - 1
    # A small per-chunk penalty breaks ties in favour of fewer chunks, conserving the scarce short ones.
    gains = np.where(prices > 0, prices - 1e-9, 0)
    best_values = np.zeros(capacity + 1)
    solutions = [()]
    for space in range(1, capacity + 1):
        candidate_values = gains[1 : space + 1] + best_values[space - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[space] = candidate_values[length - 1]
        solutions.append(
            _extend_configuration(solutions[space - length], length)
            if prices[length]
            else solutions[space - length]
        )
    improving_lengths = np.flatnonzero(
        (prices > 0) & (prices + best_values[::-1] > 1 + MIN_GAIN)
    ).tolist()
    return [
        _extend_configuration(solutions[capacity - length], length)
        for length in improving_lengths
    ]


def _extend_configuration(
    configuration: Configuration, length: int, copies: int = 1
) -> Configuration:
    entries = dict(configuration)
    entries[length] = entries.get(length, 0) + copies
    return tuple(sorted(entries.items(), reverse=True))
