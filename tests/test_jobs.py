"""Tests for end-to-end pipeline runs, restarts and downstream jobs."""

from __future__ import annotations

import csv
import logging
import shutil
from pathlib import Path

import numpy as np
import pytest

from shelfcast.cli import main
from shelfcast.jobs import reports
from shelfcast.models.training import TrainingSettings
from shelfcast.operators.risk_views import Request
from shelfcast.schemas import SERIES_KEY
from tests.support import create_duckdb_connection, run_sql_definition, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

SINGLE_TREE_SETTINGS = TrainingSettings(candidates=["tree"], cross_validate=False)
FAST_TRAINING_SETTINGS = {
    "demand": SINGLE_TREE_SETTINGS,
    "stockout": SINGLE_TREE_SETTINGS,
}
SKIP_PREPROCESSING_OPTIONS = {"skip_cleaning": True, "skip_features": True}


@pytest.fixture(scope="module")
def connection(chain):
    return create_duckdb_connection(chain)


def load_expected_by_series(connection, query_name):
    return (
        run_sql_definition(connection, query_name)
        .to_pandas()
        .set_index(SERIES_KEY)
        .sort_index()
    )


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path, caplog):
    with caplog.at_level(logging.ERROR):
        assert main(["run", "--out", str(tmp_path), "--skip-cleaning"], spark) == 1
        assert (
            main(["run", "--out", str(tmp_path), "--raw", f"{tmp_path}/nothing"], spark)
            == 1
        )
    assert "Cannot skip cleaning" in caplog.text
