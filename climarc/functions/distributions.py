"""Probability functions that Spark lacks, for whole arrays.

Both tails are computed each for itself, so that far out in either of them no
digits are lost to a difference from 1."""

from __future__ import annotations

from math import erfc, lgamma
from statistics import NormalDist

import numpy as np

#: Shapes from which on the distribution is taken by its expansion about the normal one.
LARGE = 1e5


def gamma_tails(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities of a gamma variable of scale 1 below and above ``x`` > 0."""
    below, above = np.empty(len(x)), np.empty(len(x))
    large = shape > LARGE
    near, far = ~large & (x < shape + 1), ~large & (x >= shape + 1)
    for part, tails in ((large, _expanded), (near, _series), (far, _fraction)):
        if part.any():
            below[part], above[part] = tails(shape[part], x[part])
    return below, above


def _density(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.exp(shape * np.log(x) - x - np.vectorize(lgamma, otypes=[float])(shape))


def _series(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Power series of the lower tail."""
    term = total = 1 / shape
    n = shape
    while (term > total * 1e-16).any():
        n = n + 1
        term = term * x / n
        total = total + term
    below = _density(shape, x) * total
    return below, 1 - below


def _fraction(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Continued fraction of the upper tail, by the convergents' ratios."""
    b = x + 1 - shape
    c, d = np.full(len(x), 1e300), 1 / b
    value, i, change = d, 0, np.full(len(x), 2.0)
    while (np.abs(change - 1) > 1e-15).any() and i < 10_000:
        i += 1
        a, b = i * (shape - i), b + 2
        d = 1 / (a * d + b)
        c = b + a / c
        change = c * d
        value = value * change
    above = _density(shape, x) * value
    return 1 - above, above


def _expanded(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal distribution with the first correction of the uniform expansion."""
    off = x / shape - 1
    eta = np.sign(off) * np.sqrt(2 * np.maximum(off - np.log1p(off), 0))
    close = np.abs(off) < 1e-4
    correction = np.where(close, -1 / 3 + off / 12, 1 / np.where(close, 1, off) - 1 / np.where(close, 1, eta))
    shift = np.exp(-shape * eta**2 / 2) / np.sqrt(2 * np.pi * shape) * correction
    tail = np.vectorize(erfc, otypes=[float])
    return tail(-eta * np.sqrt(shape / 2)) / 2 - shift, tail(eta * np.sqrt(shape / 2)) / 2 + shift


def normal_quantile(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Where a standard normal variable has these probabilities below and above."""
    least = np.clip(np.minimum(below, above), 1e-300, 0.5)
    return np.where(below < above, 1, -1) * np.vectorize(NormalDist().inv_cdf, otypes=[float])(least)
