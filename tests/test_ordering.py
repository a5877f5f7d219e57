"""Tests for running totals, row numbers and medians across multiple partitions."""

from __future__ import annotations

import random
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ordering import (
    compute_exact_medians,
    with_row_number,
    with_running_totals,
)
from tests.support import column, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    # Skewed input: half of the rows tie on amount, and most belong to one group.
    rows = [
        (rng.choice("aaaabc"), i, rng.choice([0, rng.randint(-5, 50)]))
        for i in range(600)
    ]
    amounts_df = make_df(spark, "kind string, id int, amount int", rows)
    result_df = with_running_totals(
        amounts_df, [F.desc("amount"), "id"], ["amount"], by=["kind"]
    )

    assert len(result_df.inputFiles()) == 8
    for kind in "abc":
        sorted_rows = (
            result_df.filter(F.col("kind") == kind)
            .orderBy(F.desc("amount"), "id")
            .collect()
        )
        sorted_amounts = sorted(
            (row[2] for row in rows if row[0] == kind), reverse=True
        )
        expected = list(accumulate(sorted_amounts))
        assert [row.running_amount for row in sorted_rows] == expected
        assert {row.total_amount for row in sorted_rows} == {expected[-1]}


def test_running_totals_without_grouping_keys(spark):
    result = (
        with_running_totals(spark.range(1, 301), ["id"], ["id"]).orderBy("id").collect()
    )
    assert result == [(n, n * (n + 1) // 2, 45_150) for n in range(1, 301)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_row_number(spark.range(500), [F.desc("id")])
    assert column(numbered_df, "position", order="id") == list(range(500, 0, -1))


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "even": [rng.random() for _ in range(400)],
        "odd": [rng.random() for _ in range(151)],
        "halves": [1.0] * 40 + [4.0] * 40,
        "mostly_zero": [0.0] * 90 + [9.0] * 10,
        "single": [-3.0],
    }
    rows = [
        (kind, value) for kind, values in groups.items() for value in [*values, None]
    ]
    values_df = make_df(spark, "kind string, value double", [*rows, ("unknown", None)])
    medians = dict(compute_exact_medians(values_df, "value", by=["kind"]).collect())
    assert medians == pytest.approx(
        {kind: median(values) for kind, values in groups.items()}
    )


def test_median_of_empty_input_is_null(spark):
    assert (
        compute_exact_medians(make_df(spark, "value double", []), "value").first()[
            "median"
        ]
        is None
    )
