"""Censored (Tobit) regression of daily demand on promotion and weekend, per category.

Demand is assumed to be normally distributed; on a censored day, sales are only a lower bound. The
likelihood depends only on the frequency of each quantity in the eight promotion/weekend/censoring
combinations, so Spark aggregates those counts and each category is fitted on a small table.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import weekend_flag
from shelfcast.operators.categories import category_totals
from shelfcast.schemas import BIGINT, DOUBLE, STRING, build_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESTIMATES_SCHEMA = build_schema(
    category=STRING,
    n_rows=BIGINT,
    n_censored=BIGINT,
    intercept=DOUBLE,
    promo_effect=DOUBLE,
    weekend_effect=DOUBLE,
    sigma=DOUBLE,
)
_REGRESSORS = ["promotion_flag", "weekend_flag"]
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-20


def _normal_logpdf(z: np.ndarray) -> np.ndarray:
    return -(z**2 + math.log(2 * math.pi)) / 2


def _normal_logsf(z: np.ndarray) -> np.ndarray:
    """Compute the normal log survival function, using an asymptotic series to avoid underflow."""
    z_small = np.minimum(z, 30)
    z_large = np.maximum(z, 30)
    exact = np.log(np.vectorize(math.erfc, otypes=[float])(z_small / math.sqrt(2)) / 2)
    series = 1 - z_large**-2 + 3 * z_large**-4 - 15 * z_large**-6 + 105 * z_large**-8
    return np.where(z < 30, exact, _normal_logpdf(z_large) + np.log(series / z_large))


def _maximise_likelihood(
    design: np.ndarray, sales: np.ndarray, censored: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the coefficients and sigma with the damped Newton method.

    The model is reparameterized as coefficients / sigma and 1 / sigma, which makes the
    log-likelihood concave (Olsen 1978), so it converges to the unique maximum from any start.
    """
    augmented = np.column_stack([-design, sales])
    uncensored_weight = weights[~censored].sum()

    def log_likelihood(theta: np.ndarray) -> float:
        if theta[-1] <= 0:
            return -math.inf
        z = augmented @ theta
        return weights @ np.where(
            censored, _normal_logsf(z), _normal_logpdf(z) + math.log(theta[-1])
        )

    theta = np.append(np.zeros(design.shape[1]), 1 / math.sqrt(weights @ sales**2))
    for _ in range(_MAX_ITERATIONS):
        z = augmented @ theta
        hazard = np.exp(_normal_logpdf(z) - _normal_logsf(z))
        gradient = -augmented.T @ (weights * np.where(censored, hazard, z))
        gradient[-1] += uncensored_weight / theta[-1]
        neg_hessian = (
            augmented.T * weights * np.where(censored, hazard * (hazard - z), 1)
        ) @ augmented
        neg_hessian[-1, -1] += uncensored_weight / theta[-1] ** 2
        step = np.linalg.solve(neg_hessian, gradient)
        if gradient @ step < _TOLERANCE:
            return theta[:-1] / theta[-1], 1 / theta[-1]
        min_log_likelihood = log_likelihood(theta) - 1e-12
        while log_likelihood(theta + step) < min_log_likelihood:
            step /= 2
        theta = theta + step
    raise ArithmeticError(
        f"The censored regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _fit_category(counts: pd.DataFrame) -> pd.DataFrame:
    censored = (counts["is_censored"] == 1).to_numpy()
    quantities_per_cell = counts[~censored].groupby(_REGRESSORS).size()
    if (quantities_per_cell >= 2).sum() < 2 ** len(_REGRESSORS):
        return pd.DataFrame(columns=_ESTIMATES_SCHEMA.names)
    n_rows = counts["n_rows"].to_numpy()
    coefficients, sigma = _maximise_likelihood(
        np.column_stack([np.ones(len(counts)), counts[_REGRESSORS]]),
        counts["quantity_sold"].to_numpy(),
        censored,
        n_rows / n_rows.sum(),
    )
    sample_sizes = n_rows.sum(), n_rows[censored].sum()
    estimate = (counts["category"].iloc[0], *sample_sizes, *coefficients, sigma)
    return pd.DataFrame([estimate], columns=_ESTIMATES_SCHEMA.names)


def fit_censored_regression(
    daily_df: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Fit a Tobit model of true daily demand for each category by maximum likelihood.

    A category is skipped unless its uncensored days have at least two distinct quantities in every
    combination of promotion and weekend, which guarantees that the maximum exists. Pass the
    ``products`` table if ``daily_df`` has no category column.
    """
    with_weekend_flag = daily_df.withColumn("weekend_flag", weekend_flag("date"))
    group_cols = [*_REGRESSORS, "is_censored", "quantity_sold"]
    counts = category_totals(with_weekend_flag, products, group_cols, n_rows=F.lit(1))
    return counts.groupBy("category").applyInPandas(_fit_category, _ESTIMATES_SCHEMA)
