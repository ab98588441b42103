"""Generalised Stirling numbers ``S(c, t)``: the total weight of ``c`` customers at ``t`` tables.

Small values come from a lookup table built with the recurrence
``S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)``. Each number is also a power series
coefficient, so it can be evaluated as a contour integral in time independent of ``c``. The integral
is accurate to eight digits for discounts up to 0.85, and to five digits at 0.95.
"""

from functools import cache
from math import lgamma

import numpy as np

TABULATED_CUSTOMERS = 512

_QUADRATURE_NODES = (np.arange(64) + 0.5) / 64


def log_stirling(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Return the logarithm of ``S(c, t) / (c - 1)!`` for ``1 <= t <= c``."""
    needs_integral = customers > TABULATED_CUSTOMERS
    log_values = _build_stirling_table(discount)[
        customers * ~needs_integral, tables * ~needs_integral
    ]
    if needs_integral.any():
        log_values[needs_integral] = log_stirling_by_integral(
            discount, customers[needs_integral], tables[needs_integral]
        )
    return log_values


def log_stirling_by_integral(
    discount: float, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute ``log_stirling`` by contour integration.

    Extracts the coefficient of ``z ** (c - 1)`` in ``w ** (t - 1) * (1 - z) ** (d - 1)``, where
    ``d`` is the discount and ``w`` is ``1 - (1 - z) ** d``. With ``z = exp(-s)``, the integral
    follows Talbot's contour through the saddle point, where the midpoint rule converges quickly.
    """
    extra_customers = customers[:, None] - 1.0
    extra_tables = tables[:, None] - 1.0
    saddle = np.maximum(
        _find_saddle_point(discount, extra_customers, extra_tables), 3 / extra_customers
    )
    scale = np.minimum(saddle, 1.5)
    max_angle = np.minimum(
        9 / (scale * np.sqrt(_moments(discount, extra_tables, saddle)[1])), np.pi
    )
    angles = max_angle * _QUADRATURE_NODES
    s = saddle + scale * (angles / np.tan(angles) - 1 + 1j * angles)
    ds_dangle = scale * (1 / np.tan(angles) - angles / np.sin(angles) ** 2 + 1j)

    log_complement = _log1mexp(-s)
    log_integrand = (
        extra_tables * _log1mexp(discount * log_complement)
        + (discount - 1) * log_complement
        + extra_customers * s
    )
    log_peak = log_integrand.real[:, :1]
    integral = (
        np.exp(log_integrand - log_peak) * ds_dangle * max_angle / np.pi
    ).imag.mean(axis=1)
    log_factorials = np.array([lgamma(count) for count in tables.tolist()])
    return (
        log_peak[:, 0]
        + np.log(integral)
        - log_factorials
        - extra_tables[:, 0] * np.log(discount)
    )


def _find_saddle_point(
    discount: float, extra_customers: np.ndarray, extra_tables: np.ndarray
) -> np.ndarray:
    """Bisect for the ``s`` at which the expected customer count is close to the actual count."""
    log_s = np.full(extra_customers.shape, -16.0)
    step = 10.0
    for _ in range(26):
        mean_too_high = (
            _moments(discount, extra_tables, np.exp(log_s))[0]
            > extra_customers - extra_tables + 0.5
        )
        log_s += np.where(mean_too_high, step, -step)
        step /= 2
    return np.exp(log_s)


def _moments(
    discount: float, extra_tables: np.ndarray, s: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the number of customers who join an existing table.

    The distribution is proportional to the terms of the power series at ``s``.
    """
    odds = 1 / np.expm1(s)
    table_size = discount * odds / np.expm1(discount * np.log1p(odds))
    first_mean = (1 - discount) * odds
    return extra_tables * (table_size - 1) + first_mean, extra_tables * table_size * (
        1 + first_mean - table_size
    ) + first_mean * (1 + odds)


def _log1mexp(x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(x))`` for complex ``x``, without losing precision at either extreme."""
    exp_x = np.exp(x)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_near_one = np.log1p(abs(exp_x) ** 2 - 2 * exp_x.real) / 2 + 1j * np.angle(
            1 - exp_x
        )
    return np.where(x.real < -1, log_near_one, np.log(-np.expm1(x)))


@cache
def _build_stirling_table(discount: float) -> np.ndarray:
    log_values = np.full((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf)
    log_values[1, 1] = 0
    for customers in range(1, TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        prev_row = log_values[customers] - np.log(customers)
        log_values[customers + 1, 1:] = prev_row[:-1]
        existing_table_term = np.log(customers - discount * tables) + prev_row[tables]
        log_values[customers + 1, tables] = np.logaddexp(
            log_values[customers + 1, tables], existing_table_term
        )
    return log_values
