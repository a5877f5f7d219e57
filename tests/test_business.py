"""Boundary cases for product segments, health scores and hypothesis tests."""

from __future__ import annotations

import math

import pytest

from shelfcast.operators import kpis, significance
from shelfcast.operators.segments import build_product_segments
from tests.support import column, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

FREQUENCIES_SCHEMA = "promotion_flag int, store_type string, stockout_flag int, value double, n_rows long"


def segments(spark, products: dict[str, tuple[float, list[float]]]):
    rows = [
        (product, "Dairy", revenue if i == 0 else 0.0, units)
        for product, (revenue, demand) in products.items()
        for i, units in enumerate(demand)
    ]
    schema = (
        "product_id string, category string, revenue double, corrected_demand double"
    )
    return build_product_segments(make_df(spark, schema, rows))


def test_abc_xyz_class_boundaries(spark):
    # Cumulative revenue shares hit exactly 70% and 90%. CVs are exactly 0, 0.5, 1 and undefined.
    products = {
        "a": (0.4, [3, 3]),
        "b": (0.3, [1, 2, 3]),
        "c": (0.2, [0, 1, 2]),
        "d": (0.1, [5]),
    }
    classes = column(segments(spark, products), "abc_xyz", order="product_id")
    assert classes == ["AX", "AY", "BZ", "CZ"]


def test_product_with_zero_revenue_and_demand_is_cz(spark):
    (row,) = segments(spark, {"a": (0.0, [0, 0])}).collect()
    assert (row.rev_share, row.cv_demand, row.abc_xyz) == (None, None, "CZ")


def test_health_bands(spark):
    schema = (
        "grain string, store_id string, stockout_rate double, lost_sales double, revenue double, "
        "turnover double"
    )
    stores = {"1": (1.0, 1.0), "2": (1.0, 0.0), "3": (0.5, 0.0), "4": (0.4, 0.0)}
    rows = [("store", store, *metrics, 9.0, 50.0) for store, metrics in stores.items()]
    kpis_df = make_df(spark, schema, [*rows, ("store", "5", 0.0, 0.0, 0.0, 1.0)])
    bands = column(kpis.compute_health_scores(kpis_df), "band", order="store_id")
    assert bands == ["red", "amber", "amber", "green", None]
    with pytest.raises(ValueError, match="positive"):
        kpis.compute_health_scores(kpis_df, target_turnover=0)


def run_hypothesis_tests(spark, rows) -> dict:
    report_df = significance.significance_report(
        make_df(spark, FREQUENCIES_SCHEMA, rows)
    )
    return {row.test_name: row for row in report_df.collect()}


def test_hypothesis_tests_match_hand_computed_values(spark):
    # Store type A sells 1, 2 and 3 units. Type B sells 3, 5 and 7 on promotion, with stockouts.
    rows = [(0, "A", 0, units, 1) for units in (1.0, 2.0, 3.0)]
    results = run_hypothesis_tests(
        spark, rows + [(1, "B", 1, units, 1) for units in (3.0, 5.0, 7.0)]
    )

    assert {name: row.statistic for name, row in results.items()} == pytest.approx(
        {
            "mann_whitney": 8.5,
            "welch": 3 / math.sqrt(5 / 3),
            "anova": 5.4,
            "levene": 0.8,
            "kruskal": 160 / 51,
            "chi_square": 8 / 3,
        }
    )
    assert results["mann_whitney"].p_value == pytest.approx(
        math.erfc(3.5 / math.sqrt(10.2)) / 2
    )
    assert results["chi_square"].p_value == pytest.approx(math.erfc(math.sqrt(4 / 3)))
    assert results["kruskal"].p_value == pytest.approx(math.erfc(math.sqrt(80 / 51)))
    sine = math.sqrt(5.4 / 9.4)
    assert results["anova"].p_value == pytest.approx(1 - sine * (3 - sine**2) / 2)
    assert {(row.n_rows, row.is_significant) for row in results.values()} == {
        (6, False)
    }


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, "A", 0, 2.0, 5), (1, "B", 0, 2.0, 7)],
        [(0, "A", 0, 1.0, 5), (0, "A", 1, 2.0, 7)],
    ],
    ids=["no rows", "all values equal", "one group"],
)
def test_undefined_hypothesis_tests_are_reported_with_null_p_values(spark, rows):
    results = run_hypothesis_tests(spark, rows)
    assert len(results) == 6
    assert {(row.p_value, row.is_significant) for row in results.values()} == {
        (None, None)
    }


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    groups = [(0, "A"), (1, "B")]
    outcomes = [(0, 1.0), (1, 4.0), (0, 9.0)]
    results = run_hypothesis_tests(
        spark, [(*group, *outcome, 10**12) for group in groups for outcome in outcomes]
    )
    assert results.pop("mann_whitney").p_value == pytest.approx(0.5)
    assert [row.p_value for row in results.values()] == pytest.approx([1] * 5)
