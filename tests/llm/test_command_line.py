"""Tests for the corpus CLI."""

from __future__ import annotations

from shelfcast.llm.__main__ import main
from tests.llm.support import documents


def test_runs_query_and_saves_result(spark, tmp_path):
    documents(spark, {1: "a", 2: "a"}).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "exact_copy_groups",
            "--corpus",
            str(tmp_path),
            "--save",
            f"{tmp_path}/groups",
        ],
        spark,
    )
    assert [
        row.keep_id for row in spark.read.parquet(f"{tmp_path}/groups").collect()
    ] == [2, 2]
