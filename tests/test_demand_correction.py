"""Tests for censored demand correction using historical averages and Tobit regression."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.operators.ledger import audit_ledger
from shelfcast.operators.panel import corrected_days, build_daily_facts
from shelfcast.operators.sales import clean_sales, daily_sales
from shelfcast.operators.tobit import fit_censored_regression
from tests.support import date, make_ledger_row, make_raw_df, make_sale, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

DAYS_SCHEMA = "category string, date date, promotion_flag int, is_censored int, quantity_sold double"


def run_demand_correction(
    spark, observations: list[tuple[str, str, int, int, bool]]
) -> dict:
    """Run demand correction on (store, product, day, units sold, stockout) tuples."""
    ledger = [
        make_ledger_row(d, store=s, product=p, closing=int(not stockout))
        for s, p, d, _, stockout in observations
    ]
    transactions = [
        make_sale(f"{s}{p}{d}", d, store_id=s, product_id=p, quantity=n)
        for s, p, d, n, _ in observations
    ]
    daily_sales_df = daily_sales(
        clean_sales(make_raw_df(spark, "pos_transactions", transactions))
    )
    corrected_df = corrected_days(
        build_daily_facts(
            audit_ledger(make_raw_df(spark, "inventory", ledger)), daily_sales_df
        )
    )
    return {
        (row.store_id, (row.date - date(0)).days): (
            row.corrected_demand,
            row.estimate_source,
        )
        for row in corrected_df.collect()
    }


def test_demand_estimates_fall_back_in_priority_order(spark):
    mondays = [
        (0, 100, False),
        (7, 4, False),
        (14, 0, True),
        (21, 5, False),
        (28, 7, False),
    ]
    later_stockouts = [(35, 1, True), (36, 2, True), (42, 50, True)]
    result = run_demand_correction(
        spark,
        [("old", "P1", *day) for day in mondays + later_stockouts]
        + [("new", "P1", 0, 1, True), ("alone", "P2", 0, 3, True)],
    )
    assert result["old", 7] == (4, "observed")
    assert result["old", 35] == (5.33, "weekday")
    assert result["old", 36] == (29, "series")
    assert result["old", 42] == (50, "weekday")
    assert result["new", 0] == (6, "product")
    assert result["alone", 0] == (3, "none")


@pytest.mark.parametrize("units, rounded", [(107, 2.68), (41, 1.02)])
def test_corrected_demand_rounds_half_to_even(spark, units, rounded):
    # Forty in-stock days, excluding Mondays, give means of 2.675 and 1.025.
    in_stock_days = [day for day in range(47) if day % 7]
    history = [
        ("S1", "P1", day, units if day == 1 else 0, False) for day in in_stock_days
    ]
    result = run_demand_correction(spark, [*history, ("S1", "P1", 49, 0, True)])
    assert result["S1", 49] == (rounded, "series")


def simulate_censored_sales(n_rows: int, stock_range: tuple[int, int]) -> np.ndarray:
    """Simulate rows of (promotion, weekend, censored, sold).

    Mean demand is ``20 + 6 * promotion + 3 * weekend``, and sales are capped at available stock.
    """
    rng = np.random.default_rng(3)
    promotion, weekend = rng.integers(0, 2, (2, n_rows))
    demand = rng.normal(20 + 6 * promotion + 3 * weekend, 5)
    stock = rng.integers(*stock_range, n_rows)
    return np.column_stack(
        [promotion, weekend, demand >= stock, np.rint(demand).clip(max=stock)]
    )


def fit(spark, **sales_by_category: np.ndarray) -> dict[str, np.ndarray]:
    rows = [
        (category, date(5 * int(weekend)), int(promotion), int(censored), float(sold))
        for category, sales in sales_by_category.items()
        for promotion, weekend, censored, sold in sales
    ]
    estimates = fit_censored_regression(make_df(spark, DAYS_SCHEMA, rows)).collect()
    return {row.category: np.array(row[3:]) for row in estimates}


def log_likelihood(sales: np.ndarray, params: np.ndarray) -> float:
    intercept, promo_effect, weekend_effect, sigma = params
    result = 0.0
    for promotion, weekend, censored, sold in sales:
        z = (
            sold - intercept - promo_effect * promotion - weekend_effect * weekend
        ) / sigma
        if censored:
            result += math.log(math.erfc(z / math.sqrt(2)))
        else:
            result -= z * z / 2 + math.log(sigma)
    return result


def test_censored_regression_maximizes_likelihood_and_recovers_parameters(spark):
    sales = simulate_censored_sales(4000, (10, 35))
    with_outlier = np.vstack([sales[:300], [0, 0, 1, 100_000]])
    estimates = fit(spark, usual=sales, outlier=with_outlier)

    assert estimates["usual"] == pytest.approx([20, 6, 3, 5], abs=0.4)
    for rows, params in (
        (sales, estimates["usual"]),
        (with_outlier, estimates["outlier"]),
    ):
        perturbations = 1e-4 * params[-1] * np.vstack([np.eye(4), -np.eye(4)])
        fitted_log_likelihood = log_likelihood(rows, params)
        assert all(
            log_likelihood(rows, params + delta) < fitted_log_likelihood
            for delta in perturbations
        )


def test_uncensored_fit_matches_ols_and_skips_categories_with_insufficient_data(spark):
    sales = simulate_censored_sales(300, (500, 501))
    no_promotions = sales[sales[:, 0] == 0]
    fully_censored = simulate_censored_sales(50, (0, 1))
    estimates = fit(
        spark, stocked=sales, no_promotions=no_promotions, always_empty=fully_censored
    )

    design_matrix = np.column_stack([np.ones(len(sales)), sales[:, :2]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, sales[:, 3], rcond=None)
    assert list(estimates) == ["stocked"]
    assert estimates["stocked"] == pytest.approx(
        [*coefficients, math.sqrt(rss / len(sales))]
    )
