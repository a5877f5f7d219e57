"""Queries that build and audit the daily store-by-product panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from shelfcast.operators import censoring, ledger, tobit
from shelfcast.operators.panel import build_demand_estimates, build_daily_facts
from shelfcast.operators.weather import clean_weather
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.schemas import DAY_KEY


def censored_demand_correction(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return units sold, demand corrected for stock-outs and the estimate source per ledger row."""
    return DerivedTables(spark, raw_folder).corrected_days.select(
        *DAY_KEY, "quantity_sold", "is_censored", "corrected_demand", "estimate_source"
    )


def demand_correction_backtest(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Backtest the demand estimates against actual sales on days without a stock-out."""
    tables = DerivedTables(spark, raw_folder)
    daily_facts_df = build_daily_facts(tables.ledger, tables.daily_sales)
    return censoring.correction_errors(
        build_demand_estimates(daily_facts_df, tables.products)
    )


def censored_demand_tobit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate uncensored daily demand per category using Tobit regression."""
    tables = DerivedTables(spark, raw_folder)
    return tobit.fit_censored_regression(tables.observed_days, tables.products)


def ledger_sales_reconciliation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the days where units sold differ between the ledger and POS data."""
    tables = DerivedTables(spark, raw_folder)
    return ledger.reconcile_with_sales(tables.ledger, tables.daily_sales)


def ledger_missing_days(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find missing date ranges within each series."""
    return ledger.find_date_gaps(
        ledger.get_ledger_keys(DerivedTables(spark, raw_folder).inventory)
    )


def ledger_replay(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rebuild book stock from deliveries and POS sales, and compare it with reported stock."""
    return ledger.replay_ledger(DerivedTables(spark, raw_folder).observed_days)
