"""Queries that clean individual raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import ingest
from shelfcast.operators import dimensions, profiling, sales, weather
from shelfcast.plans.derived import DerivedTables
from shelfcast.schemas import DAY_KEY
from shelfcast.sources.raw import read_raw
from shelfcast.sources.scratch import new_scratch_path


def pos_csv_parse(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Parse each POS export line into a typed sales record or a rejection reason."""
    lines_df = read_raw(spark, raw_folder, "pos_csv_lines")
    return ingest.load_pos_exports(
        lines_df, new_scratch_path(spark), new_scratch_path(spark)
    )


def products_clean(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the product dimension with trimmed strings and standardized category names."""
    return dimensions.clean_products(read_raw(spark, raw_folder, "products"))


def category_spellings(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Map each raw product category spelling to its standardized name."""
    return dimensions.category_spellings(read_raw(spark, raw_folder, "products"))


def stores_clean(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the deduplicated store dimension with trimmed strings."""
    return DerivedTables(spark, raw_folder).stores


def weather_gap_fill(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return weather data with missing temperatures flagged and interpolated per city."""
    return DerivedTables(spark, raw_folder).weather


def weather_normals_fill(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fill missing temperatures from the nearest available monthly climate normal."""
    tables = DerivedTables(spark, raw_folder)
    return weather.fill_from_normals(
        tables.raw("external_factors"), tables.raw("climate_normals")
    )


def city_calendar_build(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Flag holidays, festivals and weekends per city, up to a week past the last ledger date."""
    tables = DerivedTables(spark, raw_folder)
    return dimensions.build_city_calendar(
        tables.inventory, tables.raw("stores"), tables.raw("holiday_calendar")
    )


def daily_sales_rollup(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Aggregate cleaned sales by date, store and product."""
    return DerivedTables(spark, raw_folder).daily_sales


def sparse_history_products(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count days with sales per product and flag histories too sparse for lag features."""
    tables = DerivedTables(spark, raw_folder)
    return sales.build_product_histories(
        tables.sales, tables.inventory, tables.raw("products")
    )


def ledger_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Deduplicate the ledger and flag stock-outs and closing stock mismatches."""
    return DerivedTables(spark, raw_folder).ledger


def approx_distinct_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate distinct transaction, product and customer counts per store in the raw POS feed."""
    return profiling.approximate_distinct_counts(
        read_raw(spark, raw_folder, "pos_transactions")
    )
