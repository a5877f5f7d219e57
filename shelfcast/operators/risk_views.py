"""Stock-out risk reporting views for managers.

Each view takes a DataFrame with a score between 0 and 1 in ``score_col``: either a model's
``stockout_probability`` or the ``risk_score`` added by ``with_stock_level_risk``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag, total
from shelfcast.functions.risk import (
    HIGH_RISK,
    manager_action,
    risk_tier,
    stock_level_risk,
)
from shelfcast.functions.rows import stack_rows
from shelfcast.operators.categories import category_totals
from shelfcast.operators.ordering import top_n, top_n_per_group
from shelfcast.schemas import SERIES_KEY

RISK_FLAGS = ["promotion_flag", "weekend_flag", "festival_flag", "holiday"]


@dataclass(frozen=True)
class Request:
    """Case-insensitive filter criteria for a risk view. Unset fields match all rows."""

    city: str | None = None
    risk_tier: str | None = None
    store_id: str | None = None
    category: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for this query."""
        condition = F.lit(True)
        for column, value in asdict(self).items():
            if value is not None:
                condition &= F.lower(column) == F.lower(F.lit(value))
        return condition


def with_stock_level_risk(df: DataFrame) -> DataFrame:
    """Add ``risk_score``, which compares closing stock with the reorder level."""
    return df.withColumn("risk_score", stock_level_risk())


def _urgency_sort_order(score_col: str) -> list[Column | str]:
    return [F.desc(score_col), F.desc_nulls_last("reorder_qty"), *SERIES_KEY]


def rank_alerts(plan: DataFrame, score_col: str, limit: int = 5) -> DataFrame:
    """Return each store's most urgent high-risk rows, with ``store_place`` and ``chain_place``.

    The chain-wide top N is a subset of the per-store top N; other rows have a null ``chain_place``.
    """
    high_risk = plan.filter(F.col(score_col) >= HIGH_RISK)
    store_alerts = top_n_per_group(
        high_risk, ["store_id"], _urgency_sort_order(score_col), limit
    )
    chain_alerts = top_n(high_risk, _urgency_sort_order(score_col), limit)
    return store_alerts.withColumnRenamed("place", "store_place").join(
        chain_alerts.select(*SERIES_KEY, F.col("place").alias("chain_place")),
        SERIES_KEY,
        "left",
    )


def get_priority_alerts(plan: DataFrame, score_col: str, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` high-risk products per store, by risk and then reorder quantity."""
    high_risk = plan.filter(F.col(score_col) >= HIGH_RISK)
    return top_n_per_group(
        high_risk, ["store_id"], _urgency_sort_order(score_col), limit
    ).select(
        "store_id",
        "place",
        "product_id",
        score_col,
        "current_stock",
        "forecast_7day",
        "reorder_qty",
        manager_action(risk_tier(F.col(score_col))).alias("manager_action"),
    )


def build_risk_tier_heatmap(plan: DataFrame, score_col: str) -> DataFrame:
    """Count products in each risk tier and sum reorder units, per store and category."""
    tier = risk_tier(F.col(score_col))
    return (
        plan.filter(F.col("category").isNotNull())
        .groupBy("store_id", "category")
        .agg(
            F.count_if(tier == "HIGH").alias("n_high"),
            F.count_if(tier == "MEDIUM").alias("n_medium"),
            F.count_if(tier == "LOW").alias("n_low"),
            total("reorder_qty").alias("reorder_units"),
        )
    )


def run_risk_queries(
    plan: DataFrame, score_col: str, queries: Sequence[Request]
) -> DataFrame:
    """Evaluate all queries in one pass, tagging each match with a 1-based ``request_no``."""
    matches = [F.when(query.condition(), i) for i, query in enumerate(queries, start=1)]
    matched_query_ids = F.array_compact(F.array(*matches).cast("array<int>"))
    return plan.withColumn("risk_tier", risk_tier(F.col(score_col))).select(
        F.explode(matched_query_ids).alias("request_no"),
        *SERIES_KEY,
        "city",
        "category",
        score_col,
        "risk_tier",
        "reorder_qty",
    )


def risk_lift_by_flag(
    df: DataFrame, score_col: str, products: DataFrame | None = None
) -> DataFrame:
    """Compute each flag's lift per category: the mean score when on minus the mean when off.

    Pass the ``products`` table if ``df`` has no category column.
    """
    measures, flag_stats = {}, {}
    for name in RISK_FLAGS:
        states = {f"{name}_on": F.col(name) == 1, f"{name}_off": F.col(name) == 0}
        measures |= {f"n_{state}": flag(cond) for state, cond in states.items()}
        measures |= {
            state: F.when(cond, F.col(score_col)) for state, cond in states.items()
        }
        means = [F.try_divide(state, f"n_{state}") for state in states]
        flag_stats[name] = [*(f"n_{state}" for state in states), *means]
    per_flag = stack_rows(
        "driver", ["n_on", "n_off", "mean_on", "mean_off"], flag_stats
    )
    return (
        category_totals(df, products, **measures)
        .select("category", per_flag)
        .withColumn("lift", F.col("mean_on") - F.col("mean_off"))
    )


def explain_risk(current_df: DataFrame, lifts: DataFrame, score_col: str) -> DataFrame:
    """Return one row per series and flag, joined to its category's ``risk_lift_by_flag``.

    ``place`` ranks the currently active flags with positive lift, in descending order of lift.
    """
    states = {name: [F.col(name).eqNullSafe(1)] for name in RISK_FLAGS}
    raises_risk = F.col("is_active") & (F.col("lift") > 0)
    lift_window = Window.partitionBy(*SERIES_KEY).orderBy(
        raises_risk.desc_nulls_last(), F.desc("lift"), "driver"
    )
    return (
        current_df.select(
            *SERIES_KEY,
            "category",
            score_col,
            stack_rows("driver", ["is_active"], states),
        )
        .join(lifts, ["category", "driver"], "left")
        .fillna(0, ["n_on", "n_off"])
        .select(
            *SERIES_KEY,
            "driver",
            "category",
            score_col,
            "is_active",
            *lifts.drop("category", "driver").columns,
            F.when(raises_risk, F.row_number().over(lift_window)).alias("place"),
        )
    )
