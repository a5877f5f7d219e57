"""Test that table loads and updates do not shuffle more rows than necessary."""

from __future__ import annotations

import pytest
from shelfcast.operators.sales import daily_sales
from shelfcast.session import default_settings
from shelfcast.sources import tables
from tests.support import (
    get_physical_plan,
)


@pytest.fixture
def journal_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a journal."""
    plans, original_write = [], tables.Journal.write

    def capture_plan_and_write(journal, df):
        plans.append(get_physical_plan(df))
        return original_write(journal, df)

    monkeypatch.setattr(tables.Journal, "write", capture_plan_and_write)
    return plans


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    first, second = (
        default_settings(spark, {"shelfcast.trial": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("shelfcast.trial", None) == "on"
    assert spark.conf.get("shelfcast.trial", None) is None
