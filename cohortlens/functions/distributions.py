"""Tail probabilities and quantiles for the agreement statistics.

Spark SQL has no beta, gamma or chi-squared distribution functions, so these small
pure-Python helpers are applied through Arrow-batched pandas UDFs to one row per
method, after Spark has reduced the predictions to counts. The module is pickled by
value so that Python workers need no installed copy of the package.

A tail probability is the share of a density's area that lies beyond a point. Both parts of
the area are integrated numerically, each over the stretch where the density matters.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Places and weights that integrate a smooth piece exactly up to rounding.
_PLACES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_PIECES = 64
# A density so many times smaller than at its highest point (as a logarithm) adds nothing.
_NEGLIGIBLE = 60.0


def _reach(log_density: Callable, top: float, end: float) -> float:
    """How far the area counts on the way from its highest point ``top`` to ``end``."""
    least = log_density(top) - _NEGLIGIBLE
    if log_density(end) >= least:
        return end
    near, far = top, end
    for _ in range(60):
        middle = (near + far) / 2
        near, far = (middle, far) if log_density(middle) >= least else (near, middle)
    return far


def _log_area(log_density: Callable, start: float, end: float, mode: float) -> float:
    """The logarithm of the area from ``start`` to ``end`` below a density with one peak."""
    top = min(max(mode, start), end)
    area = 0.0
    for side in (_reach(log_density, top, start), _reach(log_density, top, end)):
        edges = np.linspace(top, side, _PIECES + 1)
        half = np.diff(edges)[:, None] / 2
        heights = np.exp(log_density(edges[:-1, None] + half * (_PLACES + 1)) - log_density(top))
        area += abs(float(np.sum(half * heights * _WEIGHTS)))
    return math.log(area) + float(log_density(top)) if area > 0 else -math.inf


def beta_below(a: float, b: float, x: float) -> float:
    """P(X <= x) for X from the beta distribution with a and b of at least 1."""
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)

    def log_density(t):
        t = np.clip(t, 1e-300, 1 - 1e-16)
        return (a - 1) * np.log(t) + (b - 1) * np.log1p(-t)

    mode = (a - 1) / (a + b - 2) if a + b > 2 else 0.5
    below, above = _log_area(log_density, 0.0, x, mode), _log_area(log_density, x, 1.0, mode)
    return math.exp(below - np.logaddexp(below, above))


def beta_quantile(p: float, a: float, b: float) -> float:
    """The x below which the share ``p`` of the beta distribution lies, by bisection."""
    low, high = 0.0, 1.0
    for _ in range(1100):
        middle = (low + high) / 2
        if high - low <= 4e-16 * high:
            return middle
        low, high = (middle, high) if beta_below(a, b, middle) < p else (low, middle)
    raise ArithmeticError(f"no quantile {p} found for the beta distribution of {a} and {b}")


def chi2_upper_tail(statistic: float, df: float) -> float:
    """P(X >= statistic) for X chi-squared with ``df`` degrees of freedom, at least 1."""
    if statistic <= 0.0:
        return 1.0

    # The density of the square root of X has no pole at 0, whatever the degrees of freedom.
    def log_density(root):
        root = np.maximum(root, 1e-300)
        return (df - 1) * np.log(root) - root * root / 2

    root, mode = math.sqrt(statistic), math.sqrt(df - 1)
    end = max(root, mode) + 40.0
    below = _log_area(log_density, 0.0, root, mode)
    above = _log_area(log_density, root, end, mode)
    return math.exp(above - np.logaddexp(below, above))


def binomial_upper_tail(x: float, n: float, p: float) -> float:
    """P(X >= x) for X binomial with n trials and success probability p."""
    if x <= 0:
        return 1.0
    if x > n:
        return 0.0
    return beta_below(x, n - x + 1.0, p)


def clopper_pearson(x: float, n: float, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided binomial interval for x successes in n trials."""
    alpha = 1.0 - level
    lower = 0.0 if x <= 0 else beta_quantile(alpha / 2.0, x, n - x + 1.0)
    upper = 1.0 if x >= n else beta_quantile(1.0 - alpha / 2.0, x + 1.0, n - x)
    return lower, upper


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            result = fn(*[float(v) for v in values])
            out.append(None if math.isnan(result) else result)
    return pd.Series(out, dtype="object")


@pandas_udf(DoubleType())
def interval_lower_udf(x: pd.Series, n: pd.Series) -> pd.Series:
    return _apply(lambda a, b: clopper_pearson(a, b)[0] if b > 0 else math.nan, x, n)


@pandas_udf(DoubleType())
def interval_upper_udf(x: pd.Series, n: pd.Series) -> pd.Series:
    return _apply(lambda a, b: clopper_pearson(a, b)[1] if b > 0 else math.nan, x, n)


@pandas_udf(DoubleType())
def binomial_upper_tail_udf(x: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: binomial_upper_tail(a, b, c) if b > 0 else math.nan, x, n, p)


@pandas_udf(DoubleType())
def chi2_upper_tail_udf(statistic: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(chi2_upper_tail, statistic, df)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
