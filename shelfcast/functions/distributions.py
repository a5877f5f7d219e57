"""Tail probabilities for converting test statistics to p-values.

Spark SQL has no special functions, so these run as Arrow-batched UDFs. They are only applied to
the single aggregated row that each test produces.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_P_VALUE = 1e-300
_PRECISION = 1e-15


def _continued_fraction(terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate a1 / (b1 + a2 / (b2 + ...)) from its (a, b) pairs by Lentz's method."""
    tiny = 1e-150
    value, c, d = tiny, tiny, 0.0
    for numerator, denominator in terms:
        c = (denominator + numerator / c) or tiny
        d = 1 / ((denominator + numerator * d) or tiny)
        value *= c * d
        if abs(c * d - 1) < _PRECISION:
            break
    return value


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between two large log-gammas.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (a + b))


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at x = 1 / (1 + odds).

    The continued fraction is expanded in the odds. Expanding in x would cause catastrophic
    cancellation for very large ``a``, where x is close to 1.
    """

    def generate_terms() -> Iterator[tuple[float, float]]:
        yield 1.0, 1.0
        for m in count():
            yield (a + m) * (m + 1 - b) / (odds * (a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (a + b + m) / (
                odds * (a + 2 * m + 1) * (a + 2 * m + 2)
            ), 1.0

    log_factor = (
        -a * math.log1p(odds) - (b - 1) * math.log1p(1 / odds) - _log_beta(a, b)
    )
    return math.exp(log_factor) * _continued_fraction(generate_terms()) / a


def normal_tail(z: float) -> float:
    """Return the upper-tail probability of the standard normal distribution."""
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability of the chi-square distribution."""
    if statistic <= 0:
        return 1.0
    shape, x = dof / 2, statistic / 2
    factor = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        terms = (
            (m * (shape - m) if m else 1.0, x - shape + 2 * m + 1) for m in count()
        )
        return factor * _continued_fraction(terms)
    term = series = 1 / shape
    while term > series * _PRECISION:
        shape += 1
        term *= x / shape
        series += term
    return 1 - factor * series


def f_tail(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    if statistic <= 0:
        return 1.0
    a = dof_within / 2
    b = dof_between / 2
    odds = statistic * dof_between / dof_within
    if odds > (b + 1) / (a + 1):
        return _incomplete_beta(a, b, odds)
    return 1 - _incomplete_beta(b, a, 1 / odds)


def t_tails(statistic: float, dof: float) -> float:
    """Return the two-tailed probability of Student's t distribution."""
    return f_tail(statistic * statistic, 1, dof)


def p_value(tail_fn: Callable[..., float], *cols: Column | str) -> Column:
    """Apply a tail function to columns. Return null if any input is null, and 0 on underflow."""

    def evaluate(rows: pd.Series) -> pd.Series:
        tail_probs = [
            math.nan if pd.isna(row).any() else tail_fn(*map(float, row))
            for row in rows
        ]
        p_values = pd.Series(tail_probs, dtype="float64")
        return p_values.mask(p_values < MIN_P_VALUE, 0.0)

    return F.pandas_udf(evaluate, "double")(F.array(*cols).cast("array<double>"))
