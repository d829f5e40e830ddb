"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences needed to cover the histogram, allowing fractional configuration counts (Gilmore and
Gomory, 1961). It is solved by multiplicative weights (Garg and Könemann, 2007): a length's price
decays exponentially as its demand is covered, and a knapsack selects the highest-value
configuration to use next. Runtime depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of a length's demand covered per step, unless that is less than one piece.
_STEP_FRACTION = 0.5

# Covering a length's full demand multiplies its price by exp(-_PRICE_DECAY).
_PRICE_DECAY = 0.05

# Each knapsack considers this many of the highest-priced lengths, plus as many sampled at random.
_PRICED_LENGTHS = 16


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing every piece exactly once.

    `histogram[n]` is the number of pieces of length n, up to the capacity. Length 0 must not occur.
    """
    return round_solution(solve_relaxation(histogram), histogram)


def solve_relaxation(
    histogram: np.ndarray, tolerance: float = 1e-3, max_sweeps: int = 12
) -> Counter[Configuration]:
    """Solve the LP relaxation, returning fractional configuration counts that cover the histogram.

    Each sweep covers the histogram once. A length assigned to low-value configurations is hard to
    pack, so its price is scaled up for the next sweep. Returns the best sweep, stopping early once
    one is within `tolerance`, plus one sequence, of the zero-padding lower bound.
    """
    capacity = len(histogram) - 1
    prices = np.arange(capacity + 1) / capacity
    target_sequences = (1 + tolerance) * (prices @ histogram) + 1
    sweeps = [_sweep(histogram, prices)]
    while sweeps[-1].total() > target_sequences and len(sweeps) < max_sweeps:
        avg_value = np.zeros(capacity + 1)
        for configuration, amount in sweeps[-1].items():
            lengths, counts = np.array(configuration).T
            avg_value[lengths] += (
                amount * counts / histogram[lengths] * (prices[lengths] @ counts)
            )
        prices = prices / np.where(avg_value > 0, avg_value, 1)
        sweeps.append(_sweep(histogram, prices))
    return min(sweeps, key=Counter.total)


def solve_bounded_knapsack(
    lengths: np.ndarray, prices: np.ndarray, bounds: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a bounded knapsack by dynamic programming, returning the piece count per length."""
    bundles = []
    for item, remaining in enumerate(
        np.minimum(bounds, capacity // lengths).astype(int).tolist()
    ):
        size = 1
        while remaining:
            bundles.append((item, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size

    best_values = np.zeros(capacity + 1)
    improved = np.zeros((len(bundles), capacity + 1), bool)
    for take_mask, (item, count) in zip(improved, bundles):
        space = count * lengths[item]
        with_bundle = best_values[:-space] + count * prices[item]
        np.greater(with_bundle, best_values[space:], out=take_mask[space:])
        np.maximum(with_bundle, best_values[space:], out=best_values[space:])

    selected_counts = np.zeros(len(lengths), np.int64)
    space = capacity
    for take_mask, (item, count) in zip(improved[::-1], bundles[::-1]):
        if take_mask[space]:
            selected_counts[item] += count
            space -= count * lengths[item]
    return selected_counts


def round_solution(
    solution: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round the fractional solution down, then pack the remaining pieces by best-fit decreasing."""
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    groups = []
    for configuration, amount in solution.items():
        n_sequences = min(
            int(amount + 1e-6),
            *(int(remaining[n]) // count for n, count in configuration),
        )
        for length, count in configuration:
            remaining[length] -= n_sequences * count
        if n_sequences:
            slack = capacity - sum(length * count for length, count in configuration)
            groups.append((slack, configuration, n_sequences))
    groups.sort()
    for length in np.flatnonzero(remaining)[::-1].tolist():
        _pack_best_fit(groups, length, int(remaining[length]), capacity)

    plan: Counter[Configuration] = Counter()
    for _, configuration, n_sequences in groups:
        plan[configuration] += n_sequences
    return plan


def _sweep(histogram: np.ndarray, initial_prices: np.ndarray) -> Counter[Configuration]:
    capacity = len(histogram) - 1
    uncovered = histogram.astype(np.float64)
    solution: Counter[Configuration] = Counter()
    rng = np.random.default_rng(0)
    while len(lengths := np.flatnonzero(uncovered > 1e-6)):
        # Prioritize long pieces, since they fit in fewer configurations.
        priority = lengths / capacity + uncovered[lengths] / histogram[lengths]
        prices = initial_prices[lengths] * np.exp(_PRICE_DECAY * priority)
        candidates = _select_candidate_lengths(lengths, prices / lengths, capacity, rng)
        lengths = lengths[candidates]
        prices = prices[candidates]
        counts = solve_bounded_knapsack(
            lengths, prices, np.ceil(uncovered[lengths]), capacity
        )

        lengths = lengths[counts > 0]
        counts = counts[counts > 0]
        limits = np.minimum(
            uncovered[lengths], np.maximum(_STEP_FRACTION * histogram[lengths], 1)
        )
        amount = (limits / counts).min()
        uncovered[lengths] -= amount * counts
        solution[tuple(zip(lengths.tolist(), counts.tolist()))[::-1]] += amount
    return solution


def _select_candidate_lengths(
    lengths: np.ndarray,
    token_prices: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return indices for partial pricing: top-priced lengths, a random sample, and gap fillers."""
    count = min(_PRICED_LENGTHS, len(lengths))
    top_priced = np.argpartition(-token_prices, count - 1)[:count]
    sampled = rng.choice(len(lengths), count, replace=False)
    slack = capacity - lengths[token_prices.argmax()]
    gaps = np.concatenate([capacity - lengths[top_priced], slack - lengths[sampled]])
    fillers = np.searchsorted(lengths, gaps, side="right") - 1
    return np.unique(np.concatenate([top_priced, sampled, fillers[fillers >= 0]]))


def _pack_best_fit(groups: list[tuple], length: int, count: int, capacity: int) -> None:
    """Pack `count` pieces of one length by best fit, updating identical sequences as a group."""
    while count:
        index = bisect_left(groups, (length,))
        empty_group = (capacity, (), count)
        slack, configuration, n_sequences = (
            groups.pop(index) if index < len(groups) else empty_group
        )
        per_sequence = min(slack // length, count)
        n_filled = min(n_sequences, count // per_sequence)
        updated = Counter(dict(configuration)) + Counter({length: per_sequence})
        insort(
            groups,
            (
                slack - per_sequence * length,
                tuple(sorted(updated.items(), reverse=True)),
                n_filled,
            ),
        )
        if configuration and n_filled < n_sequences:
            insort(groups, (slack, configuration, n_sequences - n_filled))
        count -= per_sequence * n_filled
