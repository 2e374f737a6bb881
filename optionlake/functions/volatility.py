"""The volatility at which the Black-Scholes formula gives an option's price.

An option and its counterpart on the other side share one time value, so the
price is first reduced to that of the option out of the money.  Its value, or
what it lacks to its upper bound, whichever is smaller, is then matched on a
logarithmic scale, which keeps full precision far out of the money and at very
high volatilities alike.
"""

import math

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

_CENTRE = 3.75
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)
_FAR = 8.0  # beyond this many deviations the normal distribution is flat in double precision
_STEPS = 36


def _scaled_erfc(z: float) -> float:
    """exp(z²) erfc(z) for z >= 0."""
    if z < 6:
        return math.exp(z * z) * math.erfc(z)
    total = term = 1.0
    for n in range(1, 30):
        term *= -(2 * n - 1) / (2 * z * z)
        total += term
    return total / (z * math.sqrt(math.pi))


def _fit_tail() -> np.ndarray:
    z = lambda t: _CENTRE * (1 + t) / (1 - t)
    return chebyshev.chebinterpolate(lambda ts: np.array([(1 + 2 * z(t)) * _scaled_erfc(z(t)) for t in ts]), 28)


_TAIL = _fit_tail()


def _tail(z: np.ndarray) -> np.ndarray:
    """The normal distribution's upper tail over its density, for z >= 0."""
    u = z / math.sqrt(2)
    return math.sqrt(math.pi / 2) * chebyshev.chebval((u - _CENTRE) / (u + _CENTRE), _TAIL) / (1 + 2 * u)


def _log_values(distance: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of an option's value out of the money and of what it lacks to
    its bound, both over sqrt(S D), where ``distance`` is |ln(S / D)|."""
    a, t = distance / s, s / 2
    up = t - a
    near, far = _tail(np.abs(up)), _tail(a + t)
    other = math.sqrt(2 * math.pi) * np.exp(np.minimum(np.abs(up), _FAR) ** 2 / 2) - near
    scale = -(a * a + t * t) / 2 - _HALF_LOG_2PI

    # For small t the difference of the two tails cancels; its series does not.
    at = _tail(a)
    first = 1 - a * at
    third = 2 * first - a * (at - a * first)
    value = np.where(t < 1e-3, 2 * t * (first + t * t / 6 * third), np.where(up > 0, other, near) - far)
    tiny = np.finfo(float).tiny
    log_value = np.where(up >= _FAR, -distance / 2, scale + np.log(np.maximum(value, tiny)))
    log_gap = np.where(up <= -_FAR, -distance / 2, scale + np.log(np.where(up > 0, near, other) + far))
    return log_value, log_gap


def solve_volatility(close, strike, years, price, is_call, rate: float) -> np.ndarray:
    """Yearly volatilities of arrays of options; NaN where no volatility gives the price."""
    paid = strike * np.exp(-rate * years)
    bound = np.where(is_call, close, paid)
    floor = np.maximum(np.where(is_call, close - paid, paid - close), 0.0)
    possible = (price > floor) & (price < bound)
    value, gap = np.where(possible, price - floor, 1.0), np.where(possible, bound - price, 1.0)
    distance = np.abs(np.log(close / strike) + rate * years)
    by_value = value <= gap
    target = np.log(np.minimum(value, gap)) - (np.log(close) + np.log(paid)) / 2

    low, high = np.full(len(price), math.log(1e-18)), np.full(len(price), math.log(400.0))
    for _ in range(_STEPS):
        middle = (low + high) / 2
        log_value, log_gap = _log_values(distance, np.exp(middle))
        too_low = np.where(by_value, log_value < target, log_gap > target)
        low, high = np.where(too_low, middle, low), np.where(too_low, high, middle)
    return np.where(possible, np.exp((low + high) / 2) / np.sqrt(years), np.nan)


def implied_volatility(close, strike, years, price, is_call, rate: float = 0.04) -> Column:
    """The yearly volatility that gives ``price``, or NULL where none does.

    Close, strike, years and price must be finite and above 0.
    """

    @F.pandas_udf("double")
    def solve(s: pd.Series, k: pd.Series, t: pd.Series, p: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(solve_volatility(*(x.to_numpy(dtype=float) for x in (s, k, t, p)), c.to_numpy() == 1, rate))

    found = solve(col(close), col(strike), col(years), col(price), col(is_call))
    return F.nullif(found, F.lit(float("nan")))
