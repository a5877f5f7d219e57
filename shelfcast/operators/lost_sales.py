"""Lost sales from stock-outs: corrected demand minus actual sales, in units and revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal, series_window
from shelfcast.functions.numeric import to_hundredths, percent, total
from shelfcast.operators.ordering import top_n
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize

RECENT_DAYS = 30


def lost_units() -> Column:
    """Return lost units, calculated as corrected demand minus quantity sold."""
    return (to_hundredths("corrected_demand") - to_hundredths("quantity_sold")) / 100


def lost_revenue_expr() -> Column:
    """Return lost units times the day's average selling price, or null if the price is unknown."""
    return lost_units() * F.col("avg_selling_price")


def lost_sales_aggregates() -> list[Column]:
    """Return the ``lost_units`` and ``lost_sales`` aggregates. Null prices add no lost revenue."""
    return [
        total(lost_units()).alias("lost_units"),
        total(lost_revenue_expr()).alias("lost_sales"),
    ]


def is_recent(as_of: dt.date | None) -> Column:
    """Check whether a row's date is later than ``as_of`` minus 30 days."""
    return F.col("date") > date_literal(as_of, -RECENT_DAYS)


def lost_sales_by_series(
    df: DataFrame, as_of: dt.date | None, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lost units and total and recent lost revenue by series and ``attributes``."""
    return df.groupBy(*SERIES_KEY, *attributes).agg(
        F.count("*").alias("n_days"),
        F.sum("is_censored").alias("censored_days"),
        *lost_sales_aggregates(),
        total(F.when(is_recent(as_of), lost_revenue_expr())).alias("lost_sales_30d"),
    )


def get_top_lost_sales(df: DataFrame, as_of: dt.date | None, n: int = 20) -> DataFrame:
    """Return the top ``n`` series by recent lost revenue, with their share of the chain total."""
    attributes = ["city", "category"]
    recent_stockouts = df.filter(is_recent(as_of) & (F.col("is_censored") == 1))
    losses = materialize(
        lost_sales_by_series(recent_stockouts, as_of, attributes)
        .select(*SERIES_KEY, *attributes, "lost_sales_30d")
        .filter(F.col("lost_sales_30d") != 0)
    )
    chain_loss = losses.agg(F.sum("lost_sales_30d")).scalar()
    order_by = [F.round("lost_sales_30d", 4).desc(), *SERIES_KEY]
    return top_n(losses.filter(F.col("lost_sales_30d") > 0), order_by, n).select(
        "place",
        *losses.columns,
        percent("lost_sales_30d", chain_loss).alias("share_pct"),
    )


def find_stockout_episodes(df: DataFrame) -> DataFrame:
    """Group consecutive stock-out rows into episodes; ``is_open`` marks those ending a series."""
    running_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_episode_ids = df.withColumns(
        {
            # Gaps and islands: the running count of in-stock rows is constant within an episode.
            "episode": F.sum(1 - F.col("stockout_flag")).over(running_window),
            "is_last_row": F.lead("date").over(series_window()).isNull(),
        }
    )
    return (
        with_episode_ids.filter(F.col("stockout_flag") == 1)
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum(lost_units()).alias("lost_units"),
            F.bool_or("is_last_row").alias("is_open"),
        )
        .drop("episode")
    )
