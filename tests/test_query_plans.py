"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.models.inputs import Encodings, FillValues, with_stockout_inputs
from shelfcast.operators import features, panel, profiling, skew
from shelfcast.plans.catalog import discover_queries
from shelfcast.plans.derived import DerivedTables
from shelfcast.schemas import PANEL_SCHEMA
from tests.support import assert_same_rows, get_physical_plan


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.findall(r"(\w+)#\d+", key) for key in keys]


@pytest.fixture
def stored_plans(monkeypatch):
    """Return a function that captures the physical plan of each DataFrame a module materializes."""

    def capture_plans(module) -> list[str]:
        plans = []
        original_materialize = module.materialize

        def materialize_spy(df):
            plans.append(get_physical_plan(df))
            return original_materialize(df)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return plans

    return capture_plans


def test_partial_deduplication_runs_before_shuffle(spark, chain):
    tables = DerivedTables(spark, chain)
    for deduplicated_df in (tables.sales, tables.ledger):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(deduplicated_df),
        )


def test_ledger_sales_join_adds_no_shuffle(spark, chain, as_if_large):
    day_key = ["date", "store_id", "product_id"]
    plan = get_physical_plan(DerivedTables(spark, chain).observed_days)
    assert get_shuffle_keys(plan) == [day_key, day_key, ["transaction_id"]]


def test_report_prunes_unused_columns(spark, chain, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(discover_queries()["promo_lift_by_category"](spark, chain))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*?)>", plan)))
    )
    assert scanned_columns == {
        *("date", "store", "product", "category"),
        *(
            "transaction_id",
            "logged_at",
            "store_id",
            "product_id",
            "quantity",
            "promotion_flag",
        ),
    }


def test_all_features_share_one_shuffle_and_one_sort(chain_features):
    plan = get_physical_plan(
        features.build_features(chain_features.select(*PANEL_SCHEMA.names))
    )
    assert get_shuffle_keys(plan) == [["store_id", "product_id"]]
    assert plan.count("Sort [") == 1


def test_large_inputs_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, chain, as_if_large
):
    plan = get_physical_plan(DerivedTables(spark, chain).features)
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_salted_join_distributes_skewed_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 50)
    skewed_df = spark.range(6000).withColumn("key", F.expr("if(id % 2 = 0, -1, id)"))
    counts_df = (
        skewed_df.filter("key < 5000")
        .groupBy("key")
        .count()
        .withColumn("twice", F.col("key") * 2)
    )

    joined_df = skew.salted_left_join(
        skewed_df, counts_df, "key", "count", spread_by=["id"]
    )
    assert_same_rows(joined_df, skewed_df.join(counts_df.drop("count"), "key", "left"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("twice").alias("n_rows")
    )
    assert partition_counts_df.agg(F.max("n_rows")).first()[0] < 1500


def test_salting_skewed_products_preserves_features(
    spark, chain, chain_features, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100)
    assert_same_rows(DerivedTables(spark, chain).features, chain_features)


@pytest.mark.parametrize(
    "name",
    [
        "promo_lift_by_category",
        "weekend_lift_by_category",
        "stockout_heatmap",
        "censored_demand_tobit",
        "risk_lift_by_category",
    ],
)
def test_daily_facts_are_aggregated_before_shuffle_by_product(
    spark, chain, as_if_large, name
):
    plan = get_physical_plan(discover_queries()[name](spark, chain))
    exchange_children = re.findall(
        r"Exchange hashpartitioning\(product_id#\d+, \d+\).*\n\W*(\w+)", plan
    )
    # The Filter belongs to the other side of the join, the product dimension.
    assert exchange_children == ["HashAggregate", "Filter"]


@pytest.mark.parametrize(
    "name", ["calendar_price_features", "demand_correction_backtest"]
)
def test_unaggregated_daily_facts_use_salted_product_key(
    spark, chain, as_if_large, monkeypatch, name
):
    unsalted = discover_queries()[name](spark, chain).toArrow()
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100)
    salted_df = discover_queries()[name](spark, chain)
    assert ["product_id", "salt"] in get_shuffle_keys(get_physical_plan(salted_df))
    assert_same_rows(salted_df, unsalted)


def test_encoding_shuffles_feature_table_at_most_once(chain_features, as_if_large):
    encodings = Encodings.learn(chain_features)
    fill_values = FillValues.learn(chain_features, encodings)
    plan = get_physical_plan(
        with_stockout_inputs(chain_features, encodings, fill_values)
    )
    assert get_shuffle_keys(plan) == [["listing"], ["listing"]]


def test_all_features_share_one_window_operator(chain_features):
    plan = get_physical_plan(
        features.build_features(chain_features.select(*PANEL_SCHEMA.names))
    )
    assert plan.count("Window [") == 1


def test_ledger_sales_join_shuffles_each_side_once_by_series_key(
    spark, chain, chain_features, stored_plans, monkeypatch
):
    monkeypatch.setattr(skew, "_LEAST_PART_ROWS", 10, raising=False)
    plans = stored_plans(panel)
    series_key = ["store_id", "product_id"]
    assert_same_rows(DerivedTables(spark, chain).features, chain_features)
    assert get_shuffle_keys(plans[0]) == [series_key, series_key, ["transaction_id"]]


def test_skewed_series_disables_partitioning_by_series(spark, chain, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 5_000)
    tables = DerivedTables(spark, chain)
    ledger_df = tables.inventory
    transactions_df = tables.raw("pos_transactions")
    skewed_df = ledger_df.limit(1).crossJoin(spark.range(10_000)).drop("id")
    assert (
        skew.estimate_series_partitions(ledger_df, transactions_df)
        == skew.estimate_series_partitions(ledger_df.limit(0), transactions_df.limit(0))
        == 1
    )
    assert (
        skew.estimate_series_partitions(ledger_df.union(skewed_df), transactions_df)
        is None
    )


def test_leakage_audit_join_reuses_existing_partitioning(spark, chain, stored_plans):
    plans = stored_plans(profiling)
    discover_queries()["feature_leakage_audit"](spark, chain)
    assert "SortMergeJoin [store_id" in plans[0]
    assert not any(len(key) == 3 for key in get_shuffle_keys(plans[0]))
