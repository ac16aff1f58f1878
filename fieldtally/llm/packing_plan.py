"""Plan sequence packing from the histogram of chunk lengths alone.

A configuration is a multiset of lengths that fits in one sequence. The linear program minimises the
fractional number of configurations needed to cover the demand for every length. The cost of solving
it depends only on the capacity, not on the number of chunks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# (length, repeat count) pairs.
Configuration = tuple[tuple[int, int], ...]
Solution = dict[Configuration, float]
Plan = Counter[Configuration]

# Approximate number of steps per pass, so fewer distinct lengths give a smaller step size.
_STEPS = 8192
_MIN_STEP_SIZE = 0.01

# A full step on a length multiplies its price by exp(-_DISCOUNT).
_DISCOUNT = 0.4

# Stop when the last or best possible improvement is at most this fraction of the sequence count.
_MIN_IMPROVEMENT = 0.001
_MAX_PASSES = 6


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return sequence counts per configuration that hold exactly the chunks in ``histogram``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    fractional = solve_configuration_lp(histogram, capacity)
    return _fill_spare_capacity(
        round_solution(fractional, histogram, capacity), capacity
    )


def solve_configuration_lp(histogram: Mapping[int, int], capacity: int) -> Solution:
    """Approximately solve the configuration LP with multiplicative weights.

    Each pass covers the full demand. The first starts with prices equal to the lengths. Later
    passes warm-start from the previous pass's mean prices, which estimate the dual solution, so
    scarce filler lengths are conserved from the start.
    """
    prices = np.array(
        [length * bool(histogram.get(length)) for length in range(capacity + 1)]
    )
    lower_bound = _count_tokens(histogram.items()) / capacity
    best, best_size = {}, math.inf
    for _ in range(_MAX_PASSES):
        solution, prices = _cover_demand(histogram, prices)
        size = sum(solution.values())
        improvement = best_size - size
        if improvement > 0:
            best, best_size = solution, size
        if min(improvement, best_size - lower_bound) <= _MIN_IMPROVEMENT * best_size:
            break
    return best


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack, returning the best value and one chosen length per capacity.

    A length is added to the table only if shorter ones cannot match its price, which prunes most
    lengths. Repeats of a length are added by doubling.
    """
    best = np.zeros(len(prices))
    chosen = np.zeros(len(prices), int)
    while length := int((prices > best * (1 + 1e-12)).argmax()):
        weight, value = length, prices[length]
        while weight < len(prices):
            candidates = best[:-weight] + value
            improved = candidates > best[weight:]
            np.copyto(best[weight:], candidates, where=improved)
            np.copyto(chosen[weight:], length, where=improved)
            weight, value = 2 * weight, 2 * value
    return best, chosen


def round_solution(
    fractional: Solution, histogram: Mapping[int, int], capacity: int
) -> Plan:
    """Round a fractional solution to an integer plan.

    Counts are rounded down, then incremented whenever the accumulated fractional parts reach one.
    Remaining chunks are packed with best-fit decreasing.
    """
    plan: Plan = Counter()
    unassigned = Counter(histogram)

    def allocate(config: Configuration, requested: int) -> None:
        count = min(
            requested, *(unassigned[length] // repeats for length, repeats in config)
        )
        plan[config] += count
        unassigned.subtract({length: count * repeats for length, repeats in config})

    for config, amount in fractional.items():
        allocate(config, int(amount))
    carry = 0.5
    for config, amount in sorted(fractional.items(), reverse=True):
        extra, carry = divmod(carry + amount % 1, 1)
        allocate(config, int(extra))
    return _best_fit_decreasing(+plan, +unassigned, capacity)


def _cover_demand(
    demand: Mapping[int, int], init_prices: np.ndarray
) -> tuple[Solution, np.ndarray]:
    """Cover the demand with the highest-value configurations; return the solution and mean prices.

    A length's price decays exponentially as its demand is covered. Lengths that are hard to pack
    therefore become relatively expensive and are prioritised in later configurations.
    """
    step = min(max(len(demand) / _STEPS, _MIN_STEP_SIZE), 1.0)
    max_amount = max(
        _count_tokens(demand.items()) / len(init_prices) * _MIN_STEP_SIZE, 1.0
    )
    remaining = {length: float(count) for length, count in demand.items() if count}
    prices = init_prices.astype(float).tolist()
    mean_prices = np.zeros(len(init_prices))
    solution: Solution = defaultdict(float)
    while remaining:
        current_prices, allocated = np.array(prices), 0.0
        best, chosen = solve_knapsack(current_prices)
        for config in _iter_best_configurations(
            prices, best, chosen.tolist(), tolerance=step / 5
        ):
            limits = (
                min(step * demand[n], remaining[n]) / repeats
                for n, repeats in config.items()
            )
            amount = min(max_amount, *limits)
            solution[tuple(sorted(config.items(), reverse=True))] += amount
            allocated += amount
            for length, repeats in config.items():
                prices[length] *= math.exp(
                    -_DISCOUNT * amount * repeats / (step * demand[length])
                )
                remaining[length] -= amount * repeats
                if remaining[length] <= 1e-12 * demand[length]:
                    del remaining[length]
                    prices[length] = 0.0
        mean_prices += current_prices / best[-1] * allocated
    return solution, mean_prices


def _iter_best_configurations(
    prices: list[float], best: np.ndarray, chosen: list[int], tolerance: float
) -> Iterator[Counter[int]]:
    """Yield the best configuration containing each length, if within ``tolerance`` of the optimum.

    All configurations share one knapsack table. The caller may lower ``prices`` between yields.
    """
    snapshot = np.array(prices)
    cutoff = (1 - tolerance) * float(best[-1])
    for first in np.flatnonzero((snapshot > 0) & (snapshot + best[::-1] >= cutoff))[
        ::-1
    ].tolist():
        lengths, free = [first], len(prices) - 1 - first
        while length := chosen[free]:
            lengths.append(length)
            free -= length
        values = [prices[length] for length in lengths]
        if sum(values) >= cutoff and all(values):
            yield Counter(lengths)


def _fill_spare_capacity(plan: Plan, capacity: int) -> Plan:
    """Repack the sequences with the shortest chunks into the spare capacity of the others."""
    spare = sum((capacity - _count_tokens(config)) * n for config, n in plan.items())
    retained, unassigned = plan.copy(), Counter()
    for config in sorted(plan, key=max):
        count = min(plan[config], spare // capacity)
        spare -= count * capacity
        retained[config] -= count
        for length, repeats in config:
            unassigned[length] += count * repeats
    return min(
        plan, _best_fit_decreasing(+retained, +unassigned, capacity), key=Counter.total
    )


def _best_fit_decreasing(
    plan: Plan, unassigned: Mapping[int, int], capacity: int
) -> Plan:
    """Assign chunks, longest first, to the tightest-fitting sequence, or a new one if none fits."""
    bins = sorted(
        (capacity - _count_tokens(config), config, count)
        for config, count in plan.items()
    )
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free, config, count = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            repeats = min(free // length, remaining)
            filled = min(count, remaining // repeats)
            insort(
                bins, (free - repeats * length, (*config, (length, repeats)), filled)
            )
            if config and filled < count:
                insort(bins, (free, config, count - filled))
            remaining -= filled * repeats
    packed: Plan = Counter()
    for _, config, count in bins:
        packed[config] += count
    return packed


def _count_tokens(config: Configuration) -> int:
    return sum(length * repeats for length, repeats in config)
