"""Tests for replenishment plans, stock projections, service levels and risk explanations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import risk_views
from shelfcast.operators.ledger import roll_stock_forward
from shelfcast.schemas import FEATURES_SCHEMA
from shelfcast.sources.scratch import create_small_dataframe
from tests.support import column, date, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_features_df(spark, rows: list[dict]):
    defaults = {
        "date": date(0),
        "store_id": "S1",
        "category": "Dairy",
        "days_of_inventory": 9.0,
    }
    return create_small_dataframe(
        spark, [defaults | row for row in rows], FEATURES_SCHEMA
    )


def test_roll_stock_forward_matches_iterative_reference(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for product, initial_stock in (("a", 12), ("b", None), ("c", -4)):
        stock = max(initial_stock or 0, 0)
        for day in range(60):
            movement = rng.randint(-9, 8)
            rows.append(
                (date(day), "S1", product, initial_stock if day == 0 else 999, movement)
            )
            expected.append(
                (stock, max(stock + movement, 0), max(-stock - movement, 0))
            )
            stock = expected[-1][1]
    schema = "date date, store_id string, product_id string, start long, move long"
    movements_df = make_df(spark, schema, rows)
    balances_df = roll_stock_forward(
        movements_df, F.col("start"), F.col("move")
    ).orderBy("product_id", "date")
    assert balances_df.select("opening", "closing", "shortfall").collect() == expected


def test_row_is_returned_for_every_matching_risk_query(spark):
    schema = (
        "store_id string, product_id string, city string, category string, score double, "
        "reorder_qty long"
    )
    rows = [("S1", "a", "Brûle", "Dairy", 0.9, 1), ("S2", "b", None, None, 0.0, 0)]
    plan_df = make_df(spark, schema, rows)
    queries = [
        risk_views.Request(city="BRÛLE", risk_tier="high"),
        risk_views.Request(category="dairy", risk_tier="low"),
        risk_views.Request(),
    ]
    result_df = risk_views.run_risk_queries(plan_df, "score", queries).select(
        "request_no", "product_id"
    )
    assert sorted(result_df.collect()) == [(1, "a"), (3, "a"), (3, "b")]
