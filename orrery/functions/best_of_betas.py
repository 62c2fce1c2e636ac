"""Probability that one of several independent Beta variables is the largest."""

from __future__ import annotations

import numpy as np

TINY = 1e-300


def _grid(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Log odds at which to integrate: fine around every variable's centre, and wide enough for the longest tail."""
    centre, spread = np.log(alpha / beta), np.sqrt(1.0 / alpha + 1.0 / beta)
    near = centre[:, None] + spread[:, None] * np.arange(-12, 12, 1 / 16)
    return np.unique(np.concatenate([near.ravel(), np.arange(-45, 45, 1 / 20)]))


def _integral(step: np.ndarray, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Integral over each interval of the cubic with these values and slopes at its ends."""
    return step * (value[:-1] + value[1:]) / 2 + step**2 * (slope[:-1] - slope[1:]) / 12


def best_of_betas(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """P(variable i is the largest) for Beta(alpha[i], beta[i]), all parameters at least 1.

    It is the integral of i's density times all others' distribution functions,
    taken over the log odds, where the densities are smooth with light tails.
    Memory grows with the number of variables, not with its square.
    """
    z = _grid(alpha, beta)
    step = np.diff(z)
    p = 1.0 / (1.0 + np.exp(-z))
    log_p, log_q = -np.logaddexp(0.0, -z), -np.logaddexp(0.0, z)

    def density(a: float, b: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Density, its slope and the distribution function on the grid."""
        log_value = a * log_p + b * log_q
        value = np.exp(log_value - log_value.max())
        slope = value * (a - (a + b) * p)
        below = np.concatenate([[0.0], np.cumsum(np.maximum(_integral(step, value, slope), 0.0))])
        return value / below[-1], slope / below[-1], np.maximum(below / below[-1], TINY)

    all_below, growth = np.zeros_like(z), np.zeros_like(z)
    for a, b in zip(alpha, beta):
        value, _, below = density(a, b)
        all_below += np.log(below)
        growth += value / below
    best = []
    for a, b in zip(alpha, beta):
        value, slope, below = density(a, b)
        others = np.exp(all_below - np.log(below))
        best.append(_integral(step, value * others, slope * others + value * others * (growth - value / below)).sum())
    return np.array(best)
