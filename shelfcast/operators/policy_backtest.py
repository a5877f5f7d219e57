"""Backtest the daily reorder policy over the full history and compare it with actuals.

Each order depends on the stock, which depends on earlier orders, so window functions cannot
express this. Instead, each series is collected into an array (bounded by the number of dates)
and folded in date order. Stock is tracked in hundredths of a unit so corrected demand is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag, to_hundredths, null_to_zero, as_long
from shelfcast.operators.lost_sales import lost_sales_aggregates
from shelfcast.operators.replenishment import PLAN_INPUTS
from shelfcast.schemas import SERIES_KEY

# Feature table columns required by the backtest.
REPLAY_INPUTS = [*PLAN_INPUTS, "opening_stock", "quantity_sold", "avg_selling_price"]

_INVENTORY_STATE_TYPE = (
    "struct<stock: long, on_order: array<struct<due: long, units: long>>, n_orders: long, "
    "ordered_units: long, lost: long, lost_sales: double, stock_days: double>"
)


def _sum_order_units(orders: Column) -> Column:
    return F.aggregate(
        orders, F.lit(0).cast("long"), lambda acc, order: acc + order.units
    )


def _advance_inventory_state(shelf: Column, day: Column) -> Column:
    """Simulate one day: receive due orders, fill demand from stock and order up to the target."""
    open_orders = F.filter(shelf.on_order, lambda order: order.due > day.date)
    balance = (
        shelf.stock
        + 100 * (_sum_order_units(shelf.on_order) - _sum_order_units(open_orders))
        - day.demand
    )
    stock = F.greatest(balance, F.lit(0))
    shortfall = F.greatest(-balance, F.lit(0))
    gap_to_target = F.rint(
        (100 * (day.target - _sum_order_units(open_orders)) - stock) / 100
    ).cast("long")
    order_units = F.greatest(gap_to_target, F.lit(0))
    order = F.struct(day.due.alias("due"), order_units.alias("units"))
    return F.struct(
        stock,
        F.when(order_units > 0, F.array_append(open_orders, order)).otherwise(
            open_orders
        ),
        shelf.n_orders + flag(order_units > 0),
        shelf.ordered_units + order_units,
        shelf.lost + shortfall,
        shelf.lost_sales + null_to_zero(shortfall / 100 * day.price),
        shelf.stock_days + stock,
    ).cast(_INVENTORY_STATE_TYPE)


def replay_reorder_rule(df: DataFrame) -> DataFrame:
    """Simulate orders, lost sales and mean stock for each series with any ``recommended_stock``.

    Each series starts from its first opening stock, and actual deliveries are ignored. No order
    is placed on days without a recommendation. Actual losses and stock are included for comparison.
    """
    daily_record = F.struct(
        F.unix_date("date").alias("date"),
        (100 * F.greatest(as_long("opening_stock"), F.lit(0))).alias("opening"),
        to_hundredths("corrected_demand").cast("long").alias("demand"),
        F.col("avg_selling_price").alias("price"),
        F.col("recommended_stock").alias("target"),
        (F.unix_date("date") + as_long("lead_days")).alias("due"),
    )
    series = df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_days"),
        F.count("recommended_stock").alias("n_targets"),
        F.sort_array(F.collect_list(daily_record)).alias("days"),
        *lost_sales_aggregates(),
        F.avg("closing_stock").alias("actual_mean_stock"),
    )
    initial_state = F.struct(F.col("days")[0].opening, F.array(), *[F.lit(0)] * 5).cast(
        _INVENTORY_STATE_TYPE
    )
    simulated = series.withColumn(
        "end", F.aggregate("days", initial_state, _advance_inventory_state)
    )
    return simulated.filter(F.col("n_targets") > 0).select(
        *SERIES_KEY,
        "n_days",
        "end.n_orders",
        "end.ordered_units",
        (F.col("end.lost") / 100).alias("policy_lost_units"),
        F.col("end.lost_sales").alias("policy_lost_sales"),
        (F.col("end.stock_days") / 100 / F.col("n_days")).alias("policy_mean_stock"),
        "lost_units",
        "lost_sales",
        "actual_mean_stock",
    )
