"""Gibbs updates for the seating arrangement in a Pitman-Yor Chinese restaurant process.

In the standard terminology, a restaurant is a context, a dish is an outcome and a customer is an
observation. The customers of each dish are partitioned into one or more tables. Predictions depend
on the seating only through the table counts, so these are sampled with the arrangements
marginalized out (Chen, Du and Buntine, "Sampling table configurations for the hierarchical
Poisson-Dirichlet process", ECML 2011). An auxiliary gamma variable per restaurant makes its dishes
conditionally independent, so different tasks can resample them in parallel.
"""

import math

import numpy as np

from wardstar.llm import arrays

# Table counts are sampled exactly for dishes with up to this many customers.
MAX_EXACT_CUSTOMERS = 512
STRENGTH_GRID = np.geomspace(0.01, 100_000, 113)
_MAX_BATCH_CELLS = 2**20


def estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Return Ney's discount estimate from the numbers of dishes observed once and twice."""
    return min(
        max((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.05), 0.95
    )


def predictive_probability(
    customers, tables, total_customers, total_tables, discount, strength, parent_prob
):
    """Return a dish's predictive probability, given its probability in the parent distribution."""
    backoff_mass = (strength + discount * total_tables) * parent_prob
    return (customers - discount * tables + backoff_mass) / (strength + total_customers)


def sample_auxiliary_variable(
    total_tables, discount: float, strength: float, rng: np.random.Generator
):
    """Sample the auxiliary gamma variable, which scales a restaurant's rate of new tables."""
    return discount * rng.gamma(strength / discount + total_tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for each dish, given its number of customers.

    A rate is the restaurant's auxiliary variable times the parent probability of the dish. The
    probability of ``t`` tables is proportional to ``rate ** t`` times a generalised Stirling number.
    """
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-100)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx], rates[use_approx], discount, rng
    )

    exact_indices = np.flatnonzero((customers > 1) & ~use_approx)
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.uint16), kind="stable")
    ]
    offsets = arrays.lengths_to_offsets(np.bincount(customers[exact_indices]))
    log_stirling = np.zeros(1)
    for count in range(2, len(offsets) - 1):
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        batch_size = _MAX_BATCH_CELLS // count
        for start in range(offsets[count], offsets[count + 1], batch_size):
            dishes = exact_indices[start : min(start + batch_size, offsets[count + 1])]
            log_weights = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
                rates[dishes]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
    return tables


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return log likelihoods over ``STRENGTH_GRID``, up to a constant, given restaurant totals."""
    return _sum_log_rising_factorials(
        STRENGTH_GRID / discount, tables
    ) - _sum_log_rising_factorials(STRENGTH_GRID, customers)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    """Sample a strength from its posterior over ``STRENGTH_GRID``, assuming a uniform prior."""
    return float(
        STRENGTH_GRID[np.argmax(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID)))]
    )


def _sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each base, sum log(base (base + 1) ... (base + count - 1)) over the counts."""
    counts, frequencies = np.unique(counts, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (
        log_gamma(bases[:, None] + counts) - log_gamma(bases)[:, None]
    ) @ frequencies


def _sample_approx_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts with the mean and variance of a saddle-point approximation.

    The tables after the first are a Poisson number of groups with heavy-tailed sizes, conditioned
    on seating all customers. Exponentially tilting the sizes until this holds in expectation
    removes the conditioning.
    """
    n_remaining = customers - 1
    low = np.full(len(n_remaining), -700.0)
    high = np.zeros(len(n_remaining))
    for _ in range(60):
        middle = (low + high) / 2
        exceeds_target = rates * -np.expm1(middle) > n_remaining * np.exp(
            middle * (1 - discount)
        )
        low = np.where(exceeds_target, middle, low)
        high = np.where(exceeds_target, high, middle)
    tilt = np.exp(low)
    mean = rates / discount * -np.expm1(low * discount)
    variance = np.clip(
        mean - n_remaining * tilt / (tilt + (1 - discount) * (1 - tilt)), 0, mean
    )
    extra_tables = mean + (rng.poisson(mean) - mean) * np.sqrt(variance / mean)
    return 1 + np.clip(
        np.floor(extra_tables + rng.random(len(n_remaining))), 0, n_remaining
    )
