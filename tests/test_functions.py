"""Tests for column expressions and tail probabilities."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.distributions import (
    chi_square_tail,
    f_tail,
    normal_tail,
    p_value,
    t_tails,
)
from shelfcast.functions.risk import manager_action, risk_tier, stock_level_risk
from shelfcast.functions.text import canonical_category, trim_whitespace
from tests.support import make_df


def evaluate(spark, schema, cases, expression) -> dict:
    """Evaluate an expression on each key of ``cases`` and return the results keyed by input."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = make_df(spark, schema, rows).select(expression).collect()
    return dict(zip(cases, [result[0] for result in results]))


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width = chr(0x200B)
    cases = {
        "\t a b \r\n": "a b",
        f"{chr(0xA0)}{chr(0x2003)}x{chr(0x3000)}{chr(0x85)}": "x",
        f"{zero_width}x": f"{zero_width}x",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, "text string", cases, trim_whitespace("text")) == cases


def test_known_categories_are_normalized_and_others_are_title_cased(spark):
    cases = {
        "pERSONAL-cARE\t": "Personal Care",
        " D a i r y 2.": "Dairy",
        "snack": "Snack",
        " READY-TO-EAT": "Ready-To-Eat",
        "ÉPICERIE & café 24h": "Épicerie & Café 24H",
        "kid's": "Kid'S",
        "": "",
        None: None,
    }
    assert evaluate(spark, "text string", cases, canonical_category("text")) == cases


def test_risk_tier_lower_bounds_are_inclusive(spark):
    cases = {0.0: "LOW", 0.39999: "LOW", 0.4: "MEDIUM", 0.69999: "MEDIUM", 0.7: "HIGH"}
    tier = risk_tier(F.col("score"))
    assert evaluate(spark, "score double", cases, tier) == cases
    actions = evaluate(spark, "score double", cases, manager_action(tier))
    assert actions[0.7] == "Raise replenishment order today."
    assert actions[0.0] == "No action needed."


def test_stock_level_risk_treats_null_and_negative_as_zero(spark):
    int_max = 2**31 - 1
    cases = {
        (7, 3): 0.7,
        (0, 0): 1.0,
        (None, 5): 0.0,
        (4, -2): 1.0,
        (int_max, int_max): 0.5,
    }
    assert (
        evaluate(spark, "reorder_lvl int, closing_stock int", cases, stock_level_risk())
        == cases
    )


def integrate_tail(log_density, start: float) -> float:
    """Integrate a density above ``start`` using the trapezoidal rule on a logarithmic grid."""
    log_grid = np.linspace(math.log(start), math.log(start) + 60, 2_000_001)
    integrand = np.exp(log_density(np.exp(log_grid)) + log_grid)
    return (integrand[1:] + integrand[:-1]).sum() / 2 * (log_grid[1] - log_grid[0])


@pytest.mark.parametrize("dof", [1, 3, 8, 51])
@pytest.mark.parametrize("statistic", [0.2, 4.0, 60.0])
def test_chi_square_tail_matches_numerical_integration(statistic, dof):
    def log_density(x):
        return (
            (dof / 2 - 1) * np.log(x)
            - x / 2
            - dof / 2 * math.log(2)
            - math.lgamma(dof / 2)
        )

    expected = integrate_tail(log_density, statistic)
    assert chi_square_tail(statistic, dof) == pytest.approx(expected, rel=1e-6, abs=0)


@pytest.mark.parametrize(
    "between, within", [(1, 1), (1, 7.3), (3, 40), (20, 5), (5, 30_000)]
)
@pytest.mark.parametrize("statistic", [0.05, 1.0, 12.0])
def test_f_tail_matches_numerical_integration(statistic, between, within):
    a, b = between / 2, within / 2
    log_norm_const = (
        a * math.log(a / b) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    )

    def log_density(x):
        return log_norm_const + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b)

    expected = integrate_tail(log_density, statistic)
    assert f_tail(statistic, between, within) == pytest.approx(
        expected, rel=1e-6, abs=0
    )


@pytest.mark.parametrize("within", [10, 38_998, 1e7, 9e9, 1.1e10, 1e12, 1e16])
@pytest.mark.parametrize("statistic", [0.5, 9.5, 300.0])
def test_f_tail_matches_closed_form_across_sample_sizes(statistic, within):
    expected = math.exp(-within / 2 * math.log1p(2 * statistic / within))
    assert f_tail(statistic, 2, within) == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize("dof", [1e9, 9e9, 1e13, 1e18])
@pytest.mark.parametrize("statistic", [-0.3, 1.96, 6.0])
def test_t_distribution_converges_to_normal(statistic, dof):
    expected = 2 * normal_tail(abs(statistic))
    assert t_tails(statistic, dof) == pytest.approx(expected, rel=1e-5, abs=0)


def test_p_value_preserves_nulls_and_flushes_underflow_to_zero(spark):
    cases = {0.0: 0.5, 37.2: 0.0, None: None}
    assert evaluate(spark, "z double", cases, p_value(normal_tail, "z")) == cases
