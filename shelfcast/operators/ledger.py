"""Stock ledger standardization, auditing and inventory roll-forward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import series_window
from shelfcast.functions.numeric import clip_lower, flag, null_to_zero, as_long
from shelfcast.functions.text import trim_whitespace
from shelfcast.operators.ordering import deduplicate_by_key
from shelfcast.operators.skew import repartition_by_series
from shelfcast.schemas import DAY_KEY, SERIES_KEY

# Deduplication tie-breakers: when trimmed keys collide, keep the row whose raw IDs sort first.
RAW_ID_COLUMNS = ["store", "product"]


def standardize_ledger(inventory: DataFrame) -> DataFrame:
    """Standardize ledger column names and trim IDs, retaining the raw ID columns."""
    return inventory.select(
        "date",
        trim_whitespace("store").alias("store_id"),
        trim_whitespace("product").alias("product_id"),
        F.col("opening").alias("opening_stock"),
        F.col("received").alias("received_stock"),
        "sold",
        F.col("closing").alias("closing_stock"),
        "reorder_lvl",
        "lead_days",
        *RAW_ID_COLUMNS,
    )


def get_ledger_keys(inventory: DataFrame) -> DataFrame:
    """Return the distinct (date, store, product) keys in the ledger."""
    return standardize_ledger(inventory).select(*DAY_KEY).distinct()


def is_stockout() -> Column:
    """Check for zero closing stock. A negative balance is a booking error, not a stock-out."""
    return F.col("closing_stock") == 0


def with_audit_flags(ledger: DataFrame) -> DataFrame:
    """Flag stock-outs and closing balances that do not reconcile or cannot be verified."""
    expected = clip_lower(
        as_long("opening_stock") + F.col("received_stock") - F.col("sold"), 0
    )
    return ledger.withColumns(
        {
            "expected_closing": expected,
            "is_inventory_mismatch": 1 - flag(F.col("closing_stock") == expected),
            "stockout_flag": flag(is_stockout()),
        }
    )


def audit_ledger(inventory: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Deduplicate by date, store and product and add audit flags. Reported values are unchanged.

    If ``n_partitions`` is given, the result is partitioned with ``repartition_by_series``.
    """
    id_mapping = dict(zip(RAW_ID_COLUMNS, SERIES_KEY))
    # Few IDs are padded, so null out raw IDs that match their trimmed form to shrink the shuffle.
    padded_ids = {raw: F.nullif(raw, trimmed) for raw, trimmed in id_mapping.items()}
    ledger = repartition_by_series(
        standardize_ledger(inventory).withColumns(padded_ids), n_partitions
    )
    # With this key order, the sort also does most of the work for downstream series windows.
    key_columns = [*SERIES_KEY, "date"] if n_partitions else DAY_KEY
    ledger = deduplicate_by_key(
        ledger, key_columns, [F.coalesce(*id_pair) for id_pair in id_mapping.items()]
    )
    return with_audit_flags(ledger.drop(*RAW_ID_COLUMNS))


def find_date_gaps(keys: DataFrame) -> DataFrame:
    """Find missing date ranges in each series, where row lags differ from calendar-day lags."""
    return (
        keys.withColumn("previous_date", F.lag("date").over(series_window()))
        .select(
            *SERIES_KEY,
            F.date_add("previous_date", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "previous_date") - 1).alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def reconcile_with_sales(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Return daily discrepancies between ledger and POS units sold, labeled by issue type."""
    ledger_sold = as_long("sold")
    pos_sold = null_to_zero(as_long("quantity_sold"))
    issue = (
        F.when(F.col("in_ledger").isNull(), "no_ledger_row")
        .when(ledger_sold.isNull(), "ledger_unknown")
        .when(F.col("n_sales").isNull() & (ledger_sold != 0), "no_sales")
        .when(ledger_sold != pos_sold, "differs")
    )
    return (
        ledger.withColumn("in_ledger", F.lit(True))
        .join(sales, DAY_KEY, "full")
        .select(
            *DAY_KEY,
            ledger_sold.alias("ledger_sold"),
            pos_sold.alias("pos_sold"),
            (ledger_sold - pos_sold).alias("difference"),
            issue.alias("issue"),
        )
        .filter(F.col("issue").isNotNull())
    )


def roll_stock_forward(
    df: DataFrame, initial_stock: Column, net_movement: Column
) -> DataFrame:
    """Add each day's ``opening`` and ``closing`` stock and its ``shortfall``.

    Each series starts from its first row's ``initial_stock`` (0 if null or negative) and changes
    by ``net_movement`` each day. Stock is floored at 0; unmet demand is lost, not backordered.
    The recurrence has a closed form: cumulative shortfall is the negated running minimum of the
    unconstrained balance, floored at 0, and closing stock is that balance plus this shortfall.
    """
    running_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = F.first(F.greatest(initial_stock, F.lit(0))).over(running_window) + F.sum(
        net_movement
    ).over(running_window)
    running_shortfall = F.col("lost_so_far")
    return (
        df.withColumn("balance", balance)
        .withColumn(
            "lost_so_far", F.greatest(-F.min("balance").over(running_window), F.lit(0))
        )
        .withColumn("closing", F.col("balance") + running_shortfall)
        .withColumn(
            "shortfall",
            running_shortfall - F.lag(running_shortfall, 1, 0).over(series_window()),
        )
        .withColumn("opening", F.col("closing") - net_movement - F.col("shortfall"))
        .drop("balance", "lost_so_far")
    )


def replay_ledger(df: DataFrame) -> DataFrame:
    """Rebuild book stock from deliveries and POS sales, and compute the drift of reported stock."""
    net_movement = null_to_zero(as_long("received_stock")) - as_long("quantity_sold")
    return roll_stock_forward(df, as_long("opening_stock"), net_movement).select(
        *DAY_KEY,
        F.col("opening").alias("book_opening"),
        F.col("closing").alias("book_closing"),
        F.col("shortfall").alias("uncovered"),
        (F.col("closing_stock") - F.col("closing")).alias("drift"),
    )
