"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfcast.sources.raw import read_raw
from shelfcast.streaming import stock
from shelfcast.streaming.landing import read_landing_stream
from tests.support import (
    date,
    make_ledger_row,
    write_raw,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def run_stream_with_restarts(
    spark, folder: Path, source: str, runs: list[list[list[dict]]], start_query
) -> None:
    """For each run, write one landing file per micro-batch and restart the query.

    Delete the last commit before each restart to simulate a crash and force a replay of that batch.
    """
    landing_dir = folder / "landing"
    checkpoint_dir = folder / "checkpoint"
    n_files = 0
    for batches in runs:
        for commit_file in (checkpoint_dir / "commits").glob(f"*{n_files - 1}*"):
            commit_file.unlink()
        for records in batches:
            n_files += 1
            write_raw(landing_dir / f"{n_files}.parquet", source, records)
            os.utime(landing_dir / f"{n_files}.parquet", (n_files, n_files))
        stream_df = read_landing_stream(
            spark, str(landing_dir), source, files_per_batch=1
        )
        start_query(stream_df, str(checkpoint_dir)).awaitTermination()
    assert (checkpoint_dir / "commits" / str(n_files - 1)).exists()


LEDGER_RUNS = [
    [
        [make_ledger_row(5, closing=9, reorder_lvl=2), make_ledger_row(1, closing=0)],
        [
            make_ledger_row(4, store="NOWHERE", product="P?", closing=0),
            make_ledger_row(2, closing=-1),
        ],
    ],
    [
        [
            make_ledger_row(5, store=" S1", closing=2, reorder_lvl=2, lead_days=4),
            make_ledger_row(3, closing=0, reorder_lvl=50),
            make_ledger_row(1, product="P1\t", closing=0),
            make_ledger_row(0, product="P2", closing=None, reorder_lvl=1),
        ]
    ],
]


def test_late_row_does_not_overwrite_newer_stock_position(spark, tmp_path):
    path = f"{tmp_path}/positions"
    run_stream_with_restarts(
        spark,
        tmp_path,
        "inventory",
        LEDGER_RUNS,
        lambda df, checkpoint_dir: stock.start_stock_positions(
            df, path, checkpoint_dir
        ),
    )
    assert sorted(stock.read_stock_positions(spark, path).collect()) == [
        ("NOWHERE", "P?", date(4), 0, None, None, None, date(4)),
        ("S1", "P1", date(5), 2, 2, 4, True, date(3)),
        ("S1", "P2", date(0), None, 1, None, None, None),
    ]


def test_each_stockout_emits_one_alert(spark, chain, tmp_path):
    path = f"{tmp_path}/alerts"
    dimension_dfs = read_raw(spark, chain, "products"), read_raw(spark, chain, "stores")
    run_stream_with_restarts(
        spark,
        tmp_path,
        "inventory",
        LEDGER_RUNS,
        lambda df, checkpoint_dir: stock.start_stockout_alerts(
            df, *dimension_dfs, path, checkpoint_dir
        ),
    )
    assert stock.read_stockout_alerts(spark, path).orderBy(F.col("date")).collect() == [
        (date(1), "S1", "P1", "Aldby", "Hypermarket", "Dairy", "V1"),
        (date(3), "S1", "P1", "Aldby", "Hypermarket", "Dairy", "V1"),
        (date(4), "NOWHERE", "P?", None, None, None, None),
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()
