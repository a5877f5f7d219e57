"""Model features and labels for each panel row.

All windows are partitioned by series and ordered by date, with offsets in rows rather than
calendar days. They share one shuffle and one sort, and values never leak between series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import series_window, weekend_flag
from shelfcast.functions.numeric import (
    clip_lower,
    exact_mean,
    flag,
    to_hundredths,
    null_to_zero,
    as_long,
    zero_if_noise,
)
from shelfcast.operators.censoring import available_stock
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.schemas import FEATURES_SCHEMA, SERIES_KEY
from shelfcast.sources.scratch import materialize

HORIZON_DAYS = 7
DEMAND_TARGET = "next_7_day_demand"
STOCKOUT_LABEL = "stockout_next_7"
DEMAND_LEVELS = ["lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14"]
MAX_COVER_DAYS = 999.0
# Stock with fewer days of cover than this is reported as at risk.
LOW_COVER_DAYS = 3


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add weekday (Monday is 0), weekend, month, ISO week and the festival flag."""
    return df.withColumns(
        {
            "day_of_week": F.weekday("date"),
            "weekend_flag": weekend_flag("date"),
            "month": F.month("date"),
            "week_no": F.weekofyear("date"),
            "festival_flag": flag(F.col("festival") == 1),
        }
    )


def _price_features() -> dict[str, Column]:
    price = F.col("avg_selling_price")
    discount = clip_lower(F.try_divide(F.col("mrp") - price, F.col("mrp")), 0)
    return {
        "price_change": zero_if_noise(price - F.lag(price).over(series_window())),
        "discount_pct": zero_if_noise(discount),
    }


def with_price_features(df: DataFrame) -> DataFrame:
    """Add the price change from the previous row and the discount as a fraction of list price."""
    return df.withColumns(_price_features())


def category_means(df: DataFrame) -> DataFrame:
    """Compute mean corrected demand per category, materialized so joins have size statistics."""
    categorized = df.filter(F.col("category").isNotNull())
    mean = exact_mean("corrected_demand").alias("category_mean")
    return materialize(categorized.groupBy("category").agg(mean))


def with_demand_history(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add lags and rolling statistics of corrected demand, using preceding rows only.

    For products with sparse history, null lags and means are imputed with the category mean of
    non-sparse products. Any ``extra_columns`` are computed in the same window pass.
    """
    window = series_window()
    trailing_7 = window.rowsBetween(-7, -1)
    trailing_14 = window.rowsBetween(-14, -1)
    history_columns = {
        "lag_1": F.lag("corrected_demand", 1).over(window),
        "lag_7": F.lag("corrected_demand", 7).over(window),
        "lag_14": F.lag("corrected_demand", 14).over(window),
        "rolling_mean_7": F.avg(to_hundredths("corrected_demand")).over(trailing_7)
        / 100,
        "rolling_mean_14": F.avg(to_hundredths("corrected_demand")).over(trailing_14)
        / 100,
        "rolling_std_7": F.stddev_samp("corrected_demand").over(trailing_7),
    }
    is_sparse = F.col("is_sparse_history") == 1
    fallback_mean = F.when(is_sparse, null_to_zero("category_mean"))
    return (
        df.withColumns(history_columns | extra_columns)
        .join(category_means(df.filter(~is_sparse)), "category", "left")
        .withColumns({name: F.coalesce(name, fallback_mean) for name in DEMAND_LEVELS})
        .drop("category_mean")
    )


def with_stock_cover(df: DataFrame) -> DataFrame:
    """Add days of stock cover at recent and same-day demand, and the gap to the reorder level."""

    def days_of_cover(demand_column: str) -> Column:
        return F.least(
            null_to_zero(F.try_divide("closing_stock", demand_column)),
            F.lit(MAX_COVER_DAYS),
        )

    return df.withColumns(
        {
            "days_of_inventory": days_of_cover("rolling_mean_7"),
            "inventory_to_demand_ratio": days_of_cover("corrected_demand"),
            "reorder_gap": as_long("reorder_lvl") - F.col("closing_stock"),
        }
    )


def _over_next_week(aggregate: Column) -> Column:
    """Aggregate over the next seven rows; return null if fewer remain, to avoid undercounting."""
    has_full_horizon = F.lead("date", HORIZON_DAYS).over(series_window()).isNotNull()
    return F.when(
        has_full_horizon, aggregate.over(series_window().rowsBetween(1, HORIZON_DAYS))
    )


def _demand_target() -> dict[str, Column]:
    return {
        DEMAND_TARGET: _over_next_week(F.sum(to_hundredths("corrected_demand"))) / 100
    }


def with_demand_target(df: DataFrame) -> DataFrame:
    """Add ``next_7_day_demand``, the sum of corrected demand over the next seven rows."""
    return df.withColumns(_demand_target())


def stockout_label() -> dict[str, Column]:
    """Return the ``stockout_next_7`` column, which flags a stock-out in the next seven rows."""
    return {STOCKOUT_LABEL: _over_next_week(F.max("stockout_flag"))}


def with_stockout_label(df: DataFrame) -> DataFrame:
    """Add the stock-out label unless it is already present, avoiding a redundant shuffle."""
    return df if STOCKOUT_LABEL in df.columns else df.withColumns(stockout_label())


def with_next_week_labels(df: DataFrame) -> DataFrame:
    """Add the demand target, stock-out label, horizon row count and ``shortage_next_7``.

    A shortage is a stock-out, or a day whose demand exceeded the available stock.
    """
    is_shortage = (F.col("stockout_flag") == 1) | (
        F.col("corrected_demand") > available_stock()
    )
    n_target_rows = F.count("*").over(series_window().rowsBetween(1, HORIZON_DAYS))
    return with_stockout_label(with_demand_target(df)).withColumns(
        {
            "n_target_rows": n_target_rows.cast("int"),
            "shortage_next_7": _over_next_week(F.max(flag(is_shortage))),
        }
    )


def with_series_features(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add the demand target and all features that need no store attributes or weather data.

    All window columns, along with any ``extra_columns``, are added together because each window
    pass copies the wide rows again.
    """
    window_columns = _price_features() | _demand_target() | extra_columns
    return with_stock_cover(with_demand_history(df, **window_columns))


def build_features(panel: DataFrame) -> DataFrame:
    """Build the 54-column feature table. Rows without a target are kept for scoring."""
    return with_calendar_features(with_series_features(panel)).select(
        *FEATURES_SCHEMA.names
    )


def select_series(
    df: DataFrame, store_id: str | None = None, product_id: str | None = None
) -> DataFrame:
    """Filter by store, product or both. Return all rows if neither is given."""
    for column, value in zip(SERIES_KEY, (store_id, product_id)):
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def get_recent_history(
    features: DataFrame,
    store_id: str | None = None,
    product_id: str | None = None,
    n_rows: int = 10,
) -> DataFrame:
    """Return demand, target, rolling mean and stock for each series' latest rows, by recency."""
    filtered = select_series(features, store_id, product_id)
    return top_n_per_group(filtered, SERIES_KEY, [F.desc("date")], n_rows).select(
        *SERIES_KEY,
        "date",
        F.col("place").alias("recency"),
        "corrected_demand",
        DEMAND_TARGET,
        "rolling_mean_7",
        "closing_stock",
    )
