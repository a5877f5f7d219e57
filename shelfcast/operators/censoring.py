"""Correction of demand censored by stock-outs.

On a stock-out day, sales are only a lower bound on demand, so the observation is censored. A model
trained on raw sales would under-forecast the products that go out of stock most often, so censored
days are adjusted upward to an estimate of their normal demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag, as_long
from shelfcast.functions.rows import stack_rows
from shelfcast.operators.ledger import is_stockout
from shelfcast.operators.ordering import median_from_frequencies
from shelfcast.schemas import SERIES_KEY

# Number of preceding same-weekday rows used for the preferred estimate.
SAME_WEEKDAY_ROWS = 4
# Maps each demand estimate to its column, in priority order.
ESTIMATE_COLUMNS = {
    "weekday": "weekday_mean",
    "series": "series_mean",
    "product": "median_sold",
}


def available_stock() -> Column:
    """Return the units available for sale on a day: opening stock plus received stock."""
    return as_long("opening_stock") + F.col("received_stock")


def censored_flag() -> Column:
    """Return 1 if the day ended out of stock or sales consumed all available stock."""
    return flag(is_stockout() | (available_stock() <= F.col("quantity_sold")))


def uncensored_sales() -> Column:
    """Return the units sold, or null if the day is censored."""
    return F.when(F.col("is_censored") == 0, F.col("quantity_sold"))


def medians_from_counts(counts_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute ``n_days``, the exact ``median_sold`` and any ``extra_aggs`` per product.

    ``counts_df`` is a frequency table of ``n_days`` by product and ``units`` sold, where ``units``
    is null for censored days. This keeps window partitions small regardless of history length.
    """
    units_window = Window.partitionBy("product_id").orderBy("units")
    full_window = units_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uncensored_days = F.when(F.col("units").isNotNull(), F.col("n_days")).otherwise(0)
    cumulative_df = counts_df.withColumn("n_rows", uncensored_days).withColumns(
        {
            "running_n_rows": F.sum("n_rows").over(units_window),
            "total_n_rows": F.sum("n_rows").over(full_window),
        }
    )
    return cumulative_df.groupBy("product_id").agg(
        F.sum("n_days").alias("n_days"),
        median_from_frequencies("units").alias("median_sold"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )


def product_medians(daily_df: DataFrame) -> DataFrame:
    """Compute each product's ``n_days`` across all stores and ``median_sold`` on uncensored days."""
    grouped = daily_df.groupBy("product_id", uncensored_sales().alias("units"))
    return medians_from_counts(grouped.agg(F.count("*").alias("n_days")))


def with_history_means(
    daily_df: DataFrame,
    series_key: Sequence[str] = tuple(SERIES_KEY),
    n_days_col: str | None = None,
) -> DataFrame:
    """Add two means of each series' prior uncensored sales, rounded half-even to two decimals.

    ``weekday_mean`` covers the previous four same-weekday rows and ``series_mean`` all prior rows.
    For pre-aggregated input, ``n_days_col`` names the column holding the number of days per row.
    """
    # Scale to hundredths so rounding ties (x.5) are exactly representable in floating point.
    scaled_sales = uncensored_sales() * 100
    day_count = F.when(scaled_sales.isNotNull(), F.col(n_days_col) if n_days_col else 1)
    weekday_window = (
        Window.partitionBy(*series_key, F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-SAME_WEEKDAY_ROWS, -1)
    )
    series_window = (
        Window.partitionBy(*series_key)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Apply the series window first so the finer-grained weekday window reuses its shuffle.
    for name, window in (
        ("series_mean", series_window),
        ("weekday_mean", weekday_window),
    ):
        mean = F.sum(scaled_sales).over(window) / F.sum(day_count).over(window)
        daily_df = daily_df.withColumn(name, F.rint(mean) / 100)
    return daily_df


def with_corrected_demand(daily_df: DataFrame) -> DataFrame:
    """Add ``corrected_demand`` to daily rows that have historical means and a product median.

    Uncensored days keep their sales. Censored days use the greater of sales and the first non-null
    estimate. ``estimate_source`` names that estimate, or is 'observed' or 'none'.
    """
    is_observed = F.col("is_censored") == 0
    units_sold = F.col("quantity_sold")
    imputed_demand = F.greatest(units_sold, F.coalesce(*ESTIMATE_COLUMNS.values()))
    sources = [
        F.when(F.isnotnull(column), name) for name, column in ESTIMATE_COLUMNS.items()
    ]
    output_cols = {
        "corrected_demand": F.when(is_observed, units_sold).otherwise(imputed_demand),
        "estimate_source": F.coalesce(
            F.when(is_observed, "observed"), *sources, F.lit("none")
        ),
    }
    return daily_df.withColumns(output_cols).drop(*ESTIMATE_COLUMNS.values())


def correction_errors(daily_df: DataFrame) -> DataFrame:
    """Compute bias, MAE and WAPE per category for each demand estimate on uncensored days.

    Censored days have no ground truth, so the estimates are evaluated against sales on uncensored
    days; 'chosen' is the estimate the correction would select. The two means use prior rows only,
    whereas the product median includes the evaluated day. A positive ``bias`` means that demand,
    and therefore reported lost sales, is overestimated.
    """
    estimates = {name: [column] for name, column in ESTIMATE_COLUMNS.items()}
    estimates["chosen"] = [F.coalesce(*ESTIMATE_COLUMNS.values())]
    error = F.col("estimate") - F.col("quantity_sold")
    return (
        daily_df.filter((F.col("is_censored") == 0) & F.col("category").isNotNull())
        .select("*", stack_rows("estimate_source", ["estimate"], estimates))
        .filter(F.col("estimate").isNotNull())
        .groupBy("category", "estimate_source")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.try_divide(F.sum(F.abs(error)), F.sum("quantity_sold")).alias("wape"),
        )
    )
