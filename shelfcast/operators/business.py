"""Standard business reports on revenue breakdowns and sales drivers.

Where a function accepts ``products``, pass the product dimension table if ``days`` has no
``category`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import exact_sum, flag, percent, percent_change
from shelfcast.operators.categories import category_totals
from shelfcast.operators.ordering import with_running_totals


def category_pareto(days: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Rank categories by revenue, with individual and cumulative shares as percentages."""
    totals_df = category_totals(days, products, revenue=F.col("revenue"))
    revenue_df = totals_df.withColumn("count", F.lit(1))
    sort_keys = [F.round("revenue", 2).desc(), "category"]
    return with_running_totals(revenue_df, sort_keys, ["revenue", "count"]).select(
        "category",
        F.col("running_count").cast("int").alias("place"),
        "revenue",
        percent("revenue", "total_revenue").alias("share_pct"),
        percent("running_revenue", "total_revenue").alias("cum_pct"),
    )


def store_weekly_revenue(days: DataFrame) -> DataFrame:
    """Compute weekly revenue per store and its week-over-week ratio. Weeks start on Monday."""
    week_start = F.date_sub("date", F.weekday("date")).alias("week_start")
    weekly_df = days.groupBy("store_id", week_start, "city", "store_type").agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, weekday(date))"))).alias("n_days"),
        F.sum("revenue").alias("revenue"),
    )
    prev_week_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth_ratio = F.try_divide("revenue", F.sum("revenue").over(prev_week_window))
    return weekly_df.withColumn("growth_ratio", growth_ratio)


def _sales_lift(
    days: DataFrame, products: DataFrame | None, flag_col: str, off: str, on: str
) -> DataFrame:
    """Compute mean units sold per category with a flag off and on, and the percentage lift."""
    conditions = {off: F.col(flag_col) == 0, on: F.col(flag_col) == 1}
    counts = {f"n_{name}": flag(cond) for name, cond in conditions.items()}
    units = {
        name: F.when(cond, F.col("quantity_sold")) for name, cond in conditions.items()
    }
    means = [
        F.try_divide(name, f"n_{name}").alias(f"mean_{name}") for name in conditions
    ]
    valid_df = days.filter(F.col(flag_col).isNotNull())
    return (
        category_totals(valid_df, products, **counts, **units)
        .select("category", *counts, *means)
        .withColumn(
            "lift_pct", percent_change(F.col(f"mean_{on}"), F.col(f"mean_{off}"))
        )
    )


def promotion_lift(days: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Compute the sales lift on promotion days for each category."""
    return _sales_lift(days, products, "promotion_flag", off="base", on="promo")


def weekend_lift(days: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Compute the weekend sales lift for each category, using each city's local weekend days."""
    return _sales_lift(days, products, "weekend", off="weekday", on="weekend")


def stockout_heatmap(days: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Compute the percentage of days that end out of stock, per store and category."""
    counts = {"n_rows": F.lit(1), "n_stockouts": F.col("stockout_flag")}
    return category_totals(days, products, ["store_id"], **counts).select(
        "store_id",
        "category",
        *counts,
        percent("n_stockouts", "n_rows").alias("stockout_pct"),
    )


def category_demand_trend(days: DataFrame) -> DataFrame:
    """Aggregate daily sales and corrected demand per category, with a 7-day rolling demand mean."""
    rolling_window = (
        Window.partitionBy("category").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    return (
        days.filter(F.col("category").isNotNull())
        .groupBy("category", "date")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("is_censored").alias("n_censored"),
            F.sum("quantity_sold").alias("units_sold"),
            exact_sum("corrected_demand").alias("corrected_units"),
        )
        .withColumn("corrected_mean_7d", F.avg("corrected_units").over(rolling_window))
    )
