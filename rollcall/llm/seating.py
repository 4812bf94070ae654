"""Predictive probabilities and Gibbs sampling for the Pitman-Yor Chinese restaurant process (CRP).

In CRP terms, each word type is a *dish* and each occurrence is a *customer* assigned to a table.
Predictions depend on the assignments only through the table count per dish, so a Gibbs step updates
a whole dish at once by sampling that count from its conditional distribution (Teh, 2006):

    P(t) ~ S(customers, t) * prod(concentration + discount * (other_tables + i)) * parent_probs ** t

where ``S`` is a generalized Stirling number and ``i`` runs from 1 to ``t - 1``.
"""

from dataclasses import dataclass

import numpy as np

from rollcall.llm.arrays import find_run_boundaries, hash_uint64

# Above this customer count, use a saddle-point approximation of the conditional distribution.
_MAX_ENUMERATED_CUSTOMERS = 128
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior shared by all contexts (restaurants) at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, the concentration above 0"
            )

    def own_share(self, customers, tables, total_customers):
        """Return the probability that a new customer joins an existing table for a given dish."""
        return (customers - self.discount * tables) / (
            self.concentration + total_customers
        )

    def backoff(self, total_customers, total_tables):
        """Return the probability of a new table, whose dish comes from the parent distribution."""
        return (self.concentration + self.discount * total_tables) / (
            self.concentration + total_customers
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent_probs: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Sample each dish's table count, given other dishes' tables and its parent probability.

        All randomness derives from the 64-bit ``keys``, so results are deterministic across tasks.
        """
        tables = np.ones(len(customers), np.int64)
        capped_counts = np.minimum(customers, _MAX_ENUMERATED_CUSTOMERS + 1).astype(
            np.uint8
        )
        order = np.argsort(capped_counts, kind="stable")
        bounds = find_run_boundaries(capped_counts[order])
        log_stirling = self._log_stirling()
        for start, end in zip(bounds, bounds[1:]):
            count = int(capped_counts[order[start]])
            if count < 2:
                continue
            n_batches = (end - start) * count // _CELLS_PER_BATCH + 1
            for batch in np.array_split(order[start:end], n_batches):
                batch_args = other_tables[batch], parent_probs[batch], keys[batch]
                if count <= _MAX_ENUMERATED_CUSTOMERS:
                    tables[batch] = self._draw_exactly(
                        log_stirling[count, 1 : count + 1], *batch_args
                    )
                else:
                    tables[batch] = self._draw_approximately(
                        customers[batch], *batch_args
                    )
        return tables

    def _log_stirling(self) -> np.ndarray:
        log_stirling = np.full((_MAX_ENUMERATED_CUSTOMERS + 1,) * 2, -np.inf)
        log_stirling[1, 1] = 0
        for n in range(1, _MAX_ENUMERATED_CUSTOMERS):
            t = np.arange(1, n + 1)
            existing_table_term = log_stirling[n, t] + np.log(n - self.discount * t)
            log_stirling[n + 1, t] = np.logaddexp(
                log_stirling[n, t - 1], existing_table_term
            )
            log_stirling[n + 1, n + 1] = 0
        return log_stirling

    def _draw_exactly(
        self, log_stirling, other_tables, parent_probs, keys
    ) -> np.ndarray:
        total_tables = other_tables + np.arange(len(log_stirling))[:, None]
        new_table_terms = np.log(
            (self.concentration + self.discount * total_tables) * parent_probs
        )
        log_weights = new_table_terms.cumsum(axis=0) + log_stirling[:, None]
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        return 1 + (cumulative < _hash_to_uniform(keys, 0) * cumulative[-1]).sum(axis=0)

    def _draw_approximately(
        self, customers, other_tables, parent_probs, keys
    ) -> np.ndarray:
        """Sample table counts using a saddle-point approximation.

        The number of additional tables is Poisson, conditioned on table sizes summing to the
        customer count. Bisection finds the tilt, ``odds``, at which this holds in expectation.
        """
        d, n_remaining = self.discount, customers - 1.0
        low = np.full(len(n_remaining), -40.0)
        high = np.log(n_remaining / (1 - d))
        for _ in range(40):
            middle = (low + high) / 2
            odds = np.exp(middle)
            # Each table increases the rate of new tables by this amount.
            feedback = parent_probs * -np.expm1(-d * np.log1p(odds))
            mean = (
                (self.concentration / d + other_tables + 1) * feedback / (1 - feedback)
            )
            size = d * odds / np.expm1(d * np.log1p(odds))
            too_high = mean * size + (1 - d) * odds > n_remaining
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        count_var = mean / (1 - feedback)
        size_var = mean * size * (1 + (1 - d) * odds - size).clip(0) + (
            1 - d
        ) * odds * (1 + odds)
        stddev = np.sqrt(count_var * size_var / (size_var + count_var * size**2))
        normal = np.sqrt(-2 * np.log(_hash_to_uniform(keys, 0))) * np.cos(
            2 * np.pi * _hash_to_uniform(keys, 1)
        )
        return 1 + np.rint(mean + stddev * normal).clip(0, n_remaining)


def _hash_to_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((hash_uint64(keys, salt) >> 12) + 0.5) / 2**52
