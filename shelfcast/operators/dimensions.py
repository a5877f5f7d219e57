"""Product and store dimensions and the city calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal, weekend_flag
from shelfcast.functions.numeric import flag
from shelfcast.functions.text import canonical_category, trim_whitespace, trim_columns
from shelfcast.operators.ordering import deduplicate_by_key


def _trim_and_deduplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Trim IDs and deduplicate on them, keeping the row whose raw ID sorts first."""
    trimmed = df.withColumns(
        {"written_id": F.col(id_column), id_column: trim_whitespace(id_column)}
    )
    return deduplicate_by_key(trimmed, [id_column], ["written_id"]).drop("written_id")


def clean_products(products: DataFrame) -> DataFrame:
    """Deduplicate products, trim text columns and normalize category names."""
    return (
        _trim_and_deduplicate_ids(products, "product_id")
        .withColumns(trim_columns("sub_category", "brand", "supplier_id"))
        .withColumn("category", canonical_category("category"))
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate stores and trim text columns."""
    trimmed_columns = trim_columns("city", "store_type", "region")
    return _trim_and_deduplicate_ids(stores, "store_id").withColumns(trimmed_columns)


def category_spellings(products: DataFrame) -> DataFrame:
    """Return each raw category spelling with its canonical name and product count."""
    return (
        products.filter(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("spelling"))
        .agg(F.count("*").alias("n_products"))
        .select(
            "spelling", canonical_category("spelling").alias("category"), "n_products"
        )
    )


def build_city_calendar(
    inventory: DataFrame, stores: DataFrame, holidays: DataFrame, days_ahead: int = 7
) -> DataFrame:
    """Build daily holiday, festival and weekend flags for each city in the raw stores table.

    Dates range from the first ledger date to ``days_ahead`` days after the last, so the calendar
    covers the forecast horizon.
    """
    min_date, max_date = inventory.agg(F.min("date"), F.max("date")).first()
    cities = stores.select(trim_whitespace("city").alias("city")).dropna().distinct()
    return (
        cities.withColumn(
            "date",
            F.explode(
                F.sequence(date_literal(min_date), date_literal(max_date, days_ahead))
            ),
        )
        .join(holidays, "date", "left")
        .select(
            "date",
            "city",
            flag(F.col("is_holiday") == 1).alias("holiday"),
            flag(F.col("is_festival") == 1).alias("festival"),
            weekend_flag("date").alias("weekend"),
            "label",
        )
    )
