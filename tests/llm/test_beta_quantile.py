"""Tests that check beta quantiles against closed-form CDFs."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.beta_quantile import with_beta_quantile
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

SHAPE_PARAMETERS = [
    *[(a, 1) for a in (0.02, 0.3, 1, 7.5, 1e6)],
    *[(1, b) for b in (0.1, 0.3, 7.5, 1e6)],
    *[(0.5, 0.5), (2, 3), (40, 2), (300, 500), (3e9, 1e9)],
]


def reference_beta_cdf(x: float, a: float, b: float) -> float:
    if b == 1:
        return x**a
    if a == 1:
        return 1 - (1 - x) ** b
    if a == b == 0.5:
        return 2 / math.pi * math.asin(math.sqrt(x))
    if a > 1e9:
        return NormalDist(a / (a + b), math.sqrt(a * b / (a + b) ** 3)).cdf(x)
    n = int(a + b - 1)
    return sum(
        math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(int(a), n + 1)
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.9])
def test_quantile_inverts_reference_cdf(spark, probability):
    shapes_df = make_df(
        spark, "a double, b double", [(float(a), float(b)) for a, b in SHAPE_PARAMETERS]
    )
    quantile_rows = with_beta_quantile(
        shapes_df, "x", F.col("a"), F.col("b"), probability
    ).collect()
    cdf_by_shape = {(a, b): reference_beta_cdf(x, a, b) for a, b, x in quantile_rows}
    assert cdf_by_shape == pytest.approx(
        dict.fromkeys(SHAPE_PARAMETERS, probability), abs=0.001
    )
