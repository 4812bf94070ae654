"""Build a sequence packing plan from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The cutting stock linear
program (Gilmore and Gomory, 1961) chooses how often to use each configuration to cover all pieces
with the fewest sequences. It is solved with multiplicative weights: each length has a dual price
that increases while the length is under-covered, and each configuration has a weight that increases
while the value of its pieces exceeds the cost of a sequence. A knapsack dynamic program generates
the highest-value configurations at the current prices. The runtime depends only on the capacity,
not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

_UPDATES_PER_ROUND = 50
_PRICE_STEP = 0.1
_PRICING_NOISE = 1e-3
# A new configuration starts at this fraction of its maximum uses, and is pruned if far below it.
_ENTRY_SHARE = 0.03
_EXIT_SHARE = 1e-3


def plan_sequences(demand: np.ndarray, rounds: int = 40) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every piece exactly one slot.

    ``demand[n]`` is the number of pieces of length ``n``, up to the capacity; ``demand[0]`` is 0.
    """
    return round_solution(solve_relaxation(demand, rounds), demand)


def solve_relaxation(
    demand: np.ndarray, rounds: int = 40
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation using ``rounds`` pricing iterations."""
    capacity = len(demand) - 1
    rng = np.random.default_rng(0)
    prices = np.arange(capacity + 1) / capacity
    # Cap prices so that the value of a sequence filled with one length never exceeds its cost.
    max_prices = 1 / (capacity // np.arange(capacity + 1).clip(1))
    weights: dict[Configuration, float] = {}
    for _ in range(rounds if demand.any() else 0):
        for configuration in price_configurations(prices, demand, _PRICING_NOISE, rng):
            weights.setdefault(
                configuration,
                _ENTRY_SHARE * _max_configuration_uses(configuration, demand),
            )
        weights, demand_ratio = _update_weights(weights, prices, demand)
        prices = np.minimum(
            prices * demand_ratio.clip(0.5, 2) ** _PRICE_STEP, max_prices
        )
    return weights


def price_configurations(
    prices: np.ndarray, demand: np.ndarray, noise: float, rng: np.random.Generator
) -> list[Configuration]:
    """Return the highest-value configuration containing each length with nonzero demand.

    Many configurations tie near the optimum. A small amount of ``noise`` breaks ties in proportion
    to piece demand; without it, every configuration would be filled with the same few lengths.
    """
    capacity = len(prices) - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = np.where(
            demand > 0, prices + noise * np.log(demand / demand.sum()), -np.inf
        )
    jitter = noise * rng.gumbel(size=8 * capacity)
    values = np.zeros(capacity + 1)
    solutions: list[Configuration] = [()]
    for size, start in enumerate(rng.integers(7 * capacity, size=capacity), 1):
        remainder = int(
            np.argmax(values[:size] + scores[size:0:-1] + jitter[start : start + size])
        )
        values[size] = values[remainder] + prices[size - remainder]
        if demand[size - remainder] and values[size] + 4 * noise >= values[size - 1]:
            solutions.append((*solutions[remainder], size - remainder))
        else:
            values[size] = values[size - 1]
            solutions.append(solutions[-1])
    return [
        tuple(sorted((length, *solutions[capacity - length]), reverse=True))
        for length in np.flatnonzero(demand).tolist()
    ]


def round_solution(
    weights: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round the weights down, then pack the remaining pieces using best-fit decreasing."""
    remaining = demand.copy()
    plan: Counter[Configuration] = Counter()
    for configuration in sorted(weights, key=weights.get, reverse=True):
        if n_uses := int(
            min(
                weights[configuration],
                _max_configuration_uses(configuration, remaining),
            )
        ):
            plan[configuration] = n_uses
            np.subtract.at(remaining, list(configuration), n_uses)
    return _pack_remaining_pieces(plan, remaining)


def _max_configuration_uses(configuration: Configuration, demand: np.ndarray) -> float:
    """Return how many times a configuration can be used without exceeding any length's demand."""
    return min(
        demand[length] / configuration.count(length) for length in set(configuration)
    )


def _update_weights(
    weights: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Iteratively scale each configuration's weight by its value at coverage-adjusted prices.

    Returns the updated weights and the demand-to-coverage ratio of each length.
    """
    lengths = np.array(
        [length for configuration in weights for length in configuration]
    )
    config_indices = np.repeat(
        np.arange(len(weights)), [len(configuration) for configuration in weights]
    )
    new_weights = np.array(list(weights.values()))
    for _ in range(_UPDATES_PER_ROUND):
        demand_ratio = demand / np.bincount(
            lengths, new_weights[config_indices], len(demand)
        ).clip(1e-30)
        new_weights *= np.bincount(config_indices, (prices * demand_ratio)[lengths])
    active_mask = (
        new_weights * np.bincount(config_indices, 1 / demand[lengths]) > _EXIT_SHARE
    )
    return {
        key: weight
        for key, weight, is_active in zip(weights, new_weights, active_mask)
        if is_active
    }, demand_ratio


def _pack_remaining_pieces(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Apply best-fit decreasing, updating sequences with the same configuration in bulk."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, n_uses) for lengths, n_uses in plan.items()
    )
    groups.append((capacity, (), int(remaining.sum())))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pending = int(remaining[length])
        while n_pending:
            free_space, lengths, n_uses = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, n_pending)
            n_updated = min(n_uses, n_pending // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_updated,
                ),
            )
            if n_updated < n_uses:
                insort(groups, (free_space, lengths, n_uses - n_updated))
            n_pending -= n_updated * per_sequence
    final_plan: Counter[Configuration] = Counter()
    for _, lengths, n_uses in groups:
        if lengths:
            final_plan[tuple(sorted(lengths, reverse=True))] += n_uses
    return final_plan
