"""Management reporting: KPIs at three grains, an executive summary and health scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import (
    clamp,
    round_float_noise,
    flag,
    percent_change,
    total,
)
from shelfcast.operators.features import LOW_COVER_DAYS
from shelfcast.operators.lost_sales import RECENT_DAYS, is_recent, lost_revenue_expr
from shelfcast.schemas import SERIES_KEY

ALL = "ALL"
UNKNOWN_CATEGORY = "UNKNOWN"

# Health score weights for availability, retained sales and inventory turnover, and the score
# thresholds for the red and green bands.
AVAILABILITY_WEIGHT = 0.4
SALES_KEPT_WEIGHT = 0.35
TURNOVER_WEIGHT = 0.25
RED_BELOW, GREEN_ABOVE = 60, 80
# Turnover at which its score component is capped: one turn per week for about five months.
TARGET_TURNOVER = 20.0


def _stock_value() -> Column:
    return F.col("closing_stock") * F.col("cost_price")


def _sum_terms(measures: dict[str, Column]) -> list[Column]:
    return [total(expr).alias(name) for name, expr in measures.items()]


def _sum_subtotals(measures: dict[str, Column]) -> list[Column]:
    return [total(name).alias(name) for name in measures]


def compute_kpi_rollup(df: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Compute retail KPIs at the store-category, store and chain grains.

    The panel is pre-aggregated by store, category and date, so the rollup and the distinct date
    count expand only the aggregated rows rather than the full panel.
    """
    is_as_of_date = F.col("date") == date_literal(as_of)
    promotion = F.col("promotion_flag")
    measures = {
        "n_rows": F.lit(1),
        "revenue": F.col("revenue"),
        "units_sold": F.col("quantity_sold"),
        "n_stockouts": F.col("stockout_flag"),
        "lost_sales": lost_revenue_expr(),
        "inventory_value": F.when(is_as_of_date, _stock_value()),
        "units_in_stock": F.when(is_as_of_date, F.col("closing_stock")),
        "cost_of_sales": F.col("quantity_sold") * F.col("cost_price"),
        "stock_value_days": _stock_value(),
        "n_promo": flag(promotion == 1),
        "n_base": flag(promotion == 0),
        "units_promo": F.when(promotion == 1, F.col("quantity_sold")),
        "units_base": F.when(promotion == 0, F.col("quantity_sold")),
    }
    grain = (
        F.when(F.grouping("store_id") == 1, "chain")
        .when(F.grouping("category") == 1, "store")
        .otherwise("store_category")
    )
    rollup_totals = (
        df.fillna(UNKNOWN_CATEGORY, ["category"])
        .groupBy("store_id", "category", "date")
        .agg(*_sum_terms(measures))
        .rollup("store_id", "category")
        .agg(
            grain.alias("grain"),
            F.count_distinct("date").alias("n_days"),
            *_sum_subtotals(measures),
        )
    )
    promo_lift = percent_change(
        F.try_divide("units_promo", "n_promo"), F.try_divide("units_base", "n_base")
    )
    daily_units = F.col("units_sold") / F.col("n_days")
    average_stock_value = F.col("stock_value_days") / F.col("n_days")
    return rollup_totals.fillna(ALL, ["store_id", "category"]).select(
        "grain",
        "store_id",
        "category",
        "revenue",
        "units_sold",
        F.try_divide("n_stockouts", "n_rows").alias("stockout_rate"),
        "lost_sales",
        "inventory_value",
        F.try_divide("units_in_stock", daily_units).alias("days_of_inventory"),
        F.try_divide("cost_of_sales", average_stock_value).alias("turnover"),
        promo_lift.alias("promo_lift_pct"),
    )


def build_executive_summary(features: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Summarize data coverage, the last 30 days vs. the prior 30, and current stock in one row."""
    is_as_of_date = F.col("date") == date_literal(as_of)
    in_current_period = is_recent(as_of)
    in_prior_period = ~in_current_period & (
        F.col("date") > date_literal(as_of, -2 * RECENT_DAYS)
    )
    measures = {
        "n_rows": F.lit(1),
        "n_recent": flag(in_current_period),
        "revenue_30d": F.when(in_current_period, F.col("revenue")),
        "revenue_before": F.when(in_prior_period, F.col("revenue")),
        "stockouts_30d": F.when(in_current_period, F.col("stockout_flag")),
        "lost_sales_30d": F.when(in_current_period, lost_revenue_expr()),
        "inventory_value": F.when(is_as_of_date, _stock_value()),
    }
    # Pre-aggregate by series because each of the three distinct counts duplicates its input.
    series_totals = features.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bool_or(
            is_as_of_date & (round_float_noise("days_of_inventory") < LOW_COVER_DAYS)
        ).alias("at_risk"),
        *_sum_terms(measures),
    )
    chain_totals = series_totals.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct(F.when(F.col("at_risk"), F.col("product_id"))).alias(
            "products_at_risk"
        ),
        *_sum_subtotals(measures),
    )
    return chain_totals.select(
        "first_date",
        "last_date",
        "n_rows",
        "n_stores",
        "n_products",
        "revenue_30d",
        percent_change(F.col("revenue_30d"), F.col("revenue_before")).alias(
            "growth_pct"
        ),
        F.try_divide("stockouts_30d", "n_recent").alias("stockout_rate_30d"),
        "lost_sales_30d",
        "inventory_value",
        "products_at_risk",
    )


def compute_health_scores(
    kpis: DataFrame, target_turnover: float = TARGET_TURNOVER
) -> DataFrame:
    """Compute store and chain health scores and bands from ``compute_kpi_rollup`` output."""
    if target_turnover <= 0:
        raise ValueError(f"target_turnover must be positive, not {target_turnover}")
    score = 100 * (
        AVAILABILITY_WEIGHT * (1 - F.col("stockout_rate"))
        + SALES_KEPT_WEIGHT * (1 - F.col("lost_share"))
        + TURNOVER_WEIGHT * F.col("turnover_norm")
    )
    rounded_score = round_float_noise("health_score")
    band = (
        F.when(rounded_score < RED_BELOW, "red")
        .when(rounded_score > GREEN_ABOVE, "green")
        .when(rounded_score.isNotNull(), "amber")
    )
    return (
        kpis.filter(F.col("grain").isin("store", "chain"))
        .select(
            "grain",
            "store_id",
            "stockout_rate",
            F.try_divide("lost_sales", "revenue").alias("lost_share"),
            "turnover",
            F.lit(float(target_turnover)).alias("target_turnover"),
            clamp(F.col("turnover") / target_turnover, 0, 1).alias("turnover_norm"),
        )
        .withColumn("health_score", score)
        .withColumn("band", band)
    )
