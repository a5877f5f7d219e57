"""Intermediate tables that queries derive from a raw data folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.layout import OutputFolder
from shelfcast.models.inputs import MODEL_COLUMNS
from shelfcast.operators import dimensions, panel, sales
from shelfcast.operators.features import (
    STOCKOUT_LABEL,
    stockout_label,
    with_calendar_features,
    with_series_features,
)
from shelfcast.operators.ledger import audit_ledger, standardize_ledger
from shelfcast.operators.ordering import get_latest_date
from shelfcast.operators.skew import repartition_by_series, estimate_series_partitions
from shelfcast.operators.weather import interpolate_temperatures
from shelfcast.schemas import DAILY_SALES_SCHEMA, DAY_KEY, FEATURES_SCHEMA, PANEL_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.raw import read_raw
from shelfcast.sources.scratch import materialize, new_scratch_path


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    """Return a unique scratch output folder for a query that runs jobs."""
    return OutputFolder(new_scratch_path(spark))


class DerivedTables:
    """Lazily initialized tables, from the raw sources through to the feature table.

    Queries use the most upstream table that has the columns they need, avoiding unnecessary reads.
    """

    def __init__(self, spark: SparkSession, raw_folder: str):
        self.spark = spark
        self.raw_folder = raw_folder

    def raw(self, name: str) -> DataFrame:
        """Read a raw source by name."""
        return read_raw(self.spark, self.raw_folder, name)

    @cached_property
    def inventory(self) -> DataFrame:
        """The raw inventory ledger."""
        return self.raw("inventory")

    @cached_property
    def today(self) -> dt.date | None:
        """The ledger's latest date."""
        return get_latest_date(self.inventory)

    @cached_property
    def products(self) -> DataFrame:
        """The cleaned product dimension, eagerly materialized.

        Materializing gives joins size statistics and lets adaptive query execution split skewed
        product partitions, which it won't do if deduplication runs in the same stage as the join.
        """
        return materialize(dimensions.clean_products(self.raw("products")))

    @cached_property
    def stores(self) -> DataFrame:
        """The cleaned store dimension."""
        return dimensions.clean_stores(self.raw("stores"))

    @cached_property
    def weather(self) -> DataFrame:
        """Daily weather with interpolated temperatures."""
        return interpolate_temperatures(self.raw("external_factors"))

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned POS transactions."""
        return sales.clean_sales(self.raw("pos_transactions"))

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sales totals per day, store and product."""
        return sales.daily_sales(self.sales)

    @cached_property
    def ledger(self) -> DataFrame:
        """The audited ledger."""
        return audit_ledger(self.inventory)

    @cached_property
    def observed_days(self) -> DataFrame:
        """The ledger joined with daily sales."""
        return panel.observed_days(self.ledger, self.daily_sales)

    @cached_property
    def observed_by_product(self) -> DataFrame:
        """``observed_days`` joined with product attributes, for results at the daily grain."""
        counts_df = standardize_ledger(self.inventory).groupBy("product_id").count()
        ledger_products_df = counts_df.toDF("product_id", "n_days").join(
            self.products, "product_id", "left"
        )
        return panel.with_products(self.observed_days, materialize(ledger_products_df))

    @cached_property
    def observed_by_store(self) -> DataFrame:
        """``observed_days`` joined with store attributes."""
        return panel.with_stores(self.observed_days, self.stores)

    @cached_property
    def corrected_days(self) -> DataFrame:
        """The ledger with units sold and corrected demand, but no prices or attributes."""
        return panel.corrected_days(self._matched_days(*DAY_KEY, "quantity_sold"))

    @cached_property
    def product_days(self) -> DataFrame:
        """The panel without store and weather columns."""
        daily_facts_df, products_df = run_concurrently(
            self.spark,
            lambda: self._matched_days(*DAILY_SALES_SCHEMA.names),
            lambda: self.products,
        )
        return panel.product_days(daily_facts_df, products_df)

    @cached_property
    def series_features(self) -> DataFrame:
        """The feature table without store, weather and calendar columns."""
        return with_series_features(self.product_days)

    @cached_property
    def panel(self) -> DataFrame:
        """The full panel."""
        return self.with_place(self.product_days).select(*PANEL_SCHEMA.names)

    @cached_property
    def features(self) -> DataFrame:
        """The full feature table."""
        return with_calendar_features(self.with_place(self.series_features)).select(
            *FEATURES_SCHEMA.names
        )

    @cached_property
    def labelled_features(self) -> DataFrame:
        """The full feature table and the stock-out label, computed in one pass over the series."""
        labelled_df = with_series_features(self.product_days, **stockout_label())
        columns = [*FEATURES_SCHEMA.names, STOCKOUT_LABEL]
        return with_calendar_features(self.with_place(labelled_df)).select(*columns)

    @cached_property
    def model_features(self) -> DataFrame:
        """The feature columns used by the models, eagerly materialized."""
        return materialize(self.features.select(*MODEL_COLUMNS))

    @cached_property
    def labelled_model_features(self) -> DataFrame:
        """The model feature columns and the stock-out label, eagerly materialized."""
        return materialize(
            self.labelled_features.select(*MODEL_COLUMNS, STOCKOUT_LABEL)
        )

    def with_place(self, df: DataFrame) -> DataFrame:
        """Join store attributes and city weather onto daily rows."""
        return panel.with_weather(panel.with_stores(df, self.stores), self.weather)

    def _matched_days(self, *sales_columns: str) -> DataFrame:
        num_partitions = estimate_series_partitions(
            self.inventory, self.raw("pos_transactions")
        )
        daily_sales_df = sales.daily_sales(
            repartition_by_series(self.sales, num_partitions)
        ).select(*sales_columns)
        return panel.build_daily_facts(
            audit_ledger(self.inventory, num_partitions), daily_sales_df
        )
