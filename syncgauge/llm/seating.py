"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Prediction needs only the number of tables that serve each dish, so only those counts are sampled.
Given one auxiliary Gamma variable per restaurant, its dishes are independent: `c` customers occupy
`t` tables with probability proportional to S(c, t) * weight**t, where S are the generalised
Stirling numbers (Teh, 2006; Buntine and Hutter, 2010). All customers of a dish can therefore be
resampled in one draw, and a restaurant can be partitioned across many tasks.
"""

from dataclasses import dataclass

import numpy as np

from syncgauge.llm.arrays import group_indices_by_key

# Dishes with more customers are sampled from a saddle-point approximation of the same distribution.
MAX_TABULATED_CUSTOMERS = 256


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def draw_openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight per unit of parent probability, given `tables`."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its counts and its restaurant's totals."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its new-table weight."""
        tables = np.minimum(customers, 1)
        stirling = log_stirling(
            self.discount, min(customers.max(initial=1), MAX_TABULATED_CUSTOMERS)
        )
        for count, dish_indices in group_indices_by_key(
            np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1)
        ):
            if count > MAX_TABULATED_CUSTOMERS:
                tables[dish_indices] += self._draw_further(
                    customers[dish_indices] - 1, weights[dish_indices], rng
                )
            elif count > 1:
                logits = np.outer(np.arange(count), np.log(weights[dish_indices]))
                logits += stirling[count, 1 : count + 1, None]
                cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
                tables[dish_indices] += (
                    cum_weights < rng.random(len(dish_indices)) * cum_weights[-1]
                ).sum(axis=0)
        return tables

    def _draw_further(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample how many tables the additional customers open, using a moment-matched binomial.

        The tables form a Poisson process whose sizes sum to the customer count. Bisection finds the
        exponential tilt at which this holds in expectation.
        """
        discount_complement = 1 - self.discount
        log_target = np.log(customers / weights)
        low = np.full(len(log_target), -40.0)
        high = np.full(len(log_target), 6.0)
        for _ in range(40):
            middle = (low + high) / 2
            tilt = np.exp(middle)
            below_target = (
                np.log(-np.expm1(-tilt)) + discount_complement * tilt < log_target
            )
            low = np.where(below_target, middle, low)
            high = np.where(below_target, high, middle)
        mean = weights / self.discount * -np.expm1(-self.discount * tilt)
        variance_reduction = customers / (1 + discount_complement * np.expm1(tilt))
        # A smaller probability is also effectively Poisson, but is lost to rounding when sampling.
        success_prob = np.maximum(variance_reduction / mean, 1e-6)
        trials = np.maximum(np.rint(mean / success_prob), 1).astype(np.int64)
        return np.minimum(rng.binomial(trials, np.minimum(mean / trials, 1)), customers)


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return a matrix of log generalised Stirling numbers.

    Entry (c, t) is the log of the total weight of all seatings of c customers at t tables.
    """
    stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    stirling[0, 0] = 0
    for n in range(max_customers):
        existing_table_term = stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        stirling[n + 1, 1 : n + 1] = np.logaddexp(existing_table_term, stirling[n, :n])
        stirling[n + 1, n + 1] = 0
    return stirling
