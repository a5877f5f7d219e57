"""Queries that build and profile the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import features, profiling
from shelfcast.operators.ordering import get_latest_date
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.schemas import DAY_KEY, SERIES_KEY
from shelfcast.sources.raw import read_sources
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_table


def demand_history_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute lag and rolling demand features for each panel row, using only preceding rows."""
    features_df = DerivedTables(spark, raw_folder).series_features
    return features_df.select(*DAY_KEY, *features.DEMAND_LEVELS, "rolling_std_7")


def stock_cover_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute days of inventory, inventory-to-demand ratio and reorder gap from closing stock."""
    return DerivedTables(spark, raw_folder).series_features.select(
        *DAY_KEY, "days_of_inventory", "inventory_to_demand_ratio", "reorder_gap"
    )


def calendar_price_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute calendar features, price change and discount off list price for each panel row."""
    tables = DerivedTables(spark, raw_folder)
    # Repartition after the product join, or the window would process a whole product in one task.
    price_features_df = features.with_price_features(
        tables.observed_by_product.repartition(*SERIES_KEY)
    )
    calendar_columns = [
        "day_of_week",
        "weekend_flag",
        "month",
        "week_no",
        "festival_flag",
    ]
    return features.with_calendar_features(tables.with_place(price_features_df)).select(
        *DAY_KEY, *calendar_columns, "price_change", "discount_pct"
    )


def next_week_targets(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute next-week demand, stock-out and shortage labels for each panel row."""
    label_columns = [features.DEMAND_TARGET, features.STOCKOUT_LABEL, "shortage_next_7"]
    labelled_df = features.with_next_week_labels(
        DerivedTables(spark, raw_folder).corrected_days
    )
    return labelled_df.select(*DAY_KEY, "n_target_rows", *label_columns)


def series_recent_history(
    spark: SparkSession,
    raw_folder: str,
    store_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the latest ten rows per series, optionally filtered by store and product."""
    return features.get_recent_history(
        DerivedTables(spark, raw_folder).series_features, store_id, product_id
    )


def feature_null_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report the null rate of each engineered feature."""
    return profiling.build_null_report(DerivedTables(spark, raw_folder).features)


def feature_target_correlation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the 15 numeric columns most correlated with next-week demand."""
    return profiling.compute_target_correlations(
        DerivedTables(spark, raw_folder).features
    )


def feature_histograms(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute 50-bin histograms of the eight main features."""
    features_df = DerivedTables(spark, raw_folder).series_features.select(
        *profiling.HISTOGRAM_FEATURES
    )
    return profiling.compute_histograms(materialize(features_df))


def approx_feature_quantiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of demand, demand variability and stock cover."""
    return profiling.approximate_quantiles(
        DerivedTables(spark, raw_folder).series_features
    )


def feature_leakage_audit(
    spark: SparkSession, raw_folder: str, hidden_days: int = 14
) -> DataFrame:
    """Detect features whose past values change when the last ``hidden_days`` days are included."""
    sources = read_sources(spark, raw_folder)
    latest_date = get_latest_date(sources.inventory)
    return profiling.audit_feature_leakage(
        sources, latest_date and latest_date - dt.timedelta(hidden_days)
    )
