"""Queries for time-based splits, model inputs and evaluation of baseline forecasts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import forecast_errors, inputs, splits
from shelfcast.operators.features import (
    DEMAND_TARGET,
    STOCKOUT_LABEL,
    with_calendar_features,
    with_stockout_label,
)
from shelfcast.operators.panel import with_stores
from shelfcast.operators.risk_views import risk_lift_by_flag, with_stock_level_risk
from shelfcast.operators.segments import build_product_segments, with_segments
from shelfcast.plans.derived import DerivedTables
from shelfcast.schemas import DAY_KEY
from shelfcast.sources.scratch import materialize


def _split_ledger(
    spark: SparkSession, raw_folder: str, *extra_columns: str
) -> DataFrame:
    """Return each ledger row's date, label and split, plus requested ledger or risk columns."""
    labelled_df = with_stock_level_risk(
        with_stockout_label(DerivedTables(spark, raw_folder).ledger)
    )
    selected_df = materialize(
        labelled_df.select("date", STOCKOUT_LABEL, *extra_columns)
    )
    return splits.with_split(selected_df, STOCKOUT_LABEL)


def _baseline_forecasts(tables: DerivedTables, *extra_columns: str) -> DataFrame:
    """Return each row's date, target, naive forecast and split, plus requested feature columns."""
    forecasts_df = forecast_errors.with_baseline_forecast(tables.series_features)
    selected_df = materialize(
        forecasts_df.select(
            "date", DEMAND_TARGET, forecast_errors.FORECAST, *extra_columns
        )
    )
    return splits.with_split(selected_df, DEMAND_TARGET)


def holdout_split(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Assign ledger rows to time-based splits, with balanced class weights for training rows."""
    split_df = _split_ledger(spark, raw_folder, "store_id", "product_id")
    weight = splits.balanced_weight(split_df.filter(splits.is_train()), STOCKOUT_LABEL)
    class_weight = F.when(splits.is_train(), weight).alias("class_weight")
    return split_df.select(*DAY_KEY, "split_name", class_weight)


def time_series_folds(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the dates and sizes of the five expanding-window validation folds."""
    return splits.fold_table(_split_ledger(spark, raw_folder))


def demand_model_inputs(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build numeric and indicator demand model inputs, fitting encodings on training rows only."""
    split_df = splits.with_split(
        DerivedTables(spark, raw_folder).model_features, DEMAND_TARGET
    )
    encodings = inputs.Encodings.learn(split_df.filter(splits.is_train()))
    return inputs.with_demand_inputs(split_df, encodings).select(
        *DAY_KEY,
        "split_name",
        DEMAND_TARGET,
        *inputs.DEMAND_NUMERIC_INPUTS,
        "indicators",
    )


def baseline_backtest(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute naive forecast errors on the holdout and each fold, as a baseline for models."""
    forecasts_df = _baseline_forecasts(DerivedTables(spark, raw_folder))
    eval_blocks = [
        splits.holdout_block(),
        *splits.fold_blocks(forecasts_df, trainable_only=False),
    ]
    return forecast_errors.errors_by_block(forecasts_df, eval_blocks)


def forecast_error_by_segment(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the naive forecast's holdout errors by ABC class and by store type."""
    tables = DerivedTables(spark, raw_folder)
    segment_input_columns = ["product_id", "category", "revenue", "corrected_demand"]
    forecasts_df = _baseline_forecasts(tables, "store_id", *segment_input_columns)
    holdout_df = with_stores(forecasts_df.filter(splits.is_holdout()), tables.stores)
    segmented_df = with_segments(
        holdout_df, build_product_segments(forecasts_df), "abc_class"
    )
    return forecast_errors.errors_by_segment(segmented_df)


def forecast_error_over_time(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare actual demand with the naive forecast by day at chain, category and store level."""
    forecasts_df = forecast_errors.with_baseline_forecast(
        DerivedTables(spark, raw_folder).series_features
    )
    return forecast_errors.errors_over_time(forecasts_df)


def forecast_residual_histogram(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the histogram, bias and spread of the naive forecast's holdout residuals."""
    forecasts_df = _baseline_forecasts(DerivedTables(spark, raw_folder))
    return forecast_errors.residual_histogram(forecasts_df.filter(splits.is_holdout()))


def risk_lift_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute mean risk score lift per category on promotions, weekends, festivals and holidays."""
    tables = DerivedTables(spark, raw_folder)
    daily_df = with_calendar_features(tables.with_place(tables.observed_days))
    return risk_lift_by_flag(
        with_stock_level_risk(daily_df), "risk_score", tables.products
    )
