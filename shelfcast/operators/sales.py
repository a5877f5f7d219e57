"""Deduplicate and validate POS transactions, and aggregate them into daily sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag, null_to_zero, total
from shelfcast.functions.text import trim_whitespace, trim_columns
from shelfcast.operators.ordering import deduplicate_by_key
from shelfcast.operators.skew import repartition_by_series, salted_left_join
from shelfcast.schemas import DAY_KEY, SALES_SCHEMA, SERIES_KEY
from shelfcast.sources.scratch import materialize

# Minimum number of days with sales for a product's lag features to be reliable.
MIN_SALE_DAYS = 14
FAULT_REASONS = ("negative_quantity", "missing_key")
# Duplicates of a transaction id are first ranked within blocks of this many input rows.
_BLOCK_ROWS = 100_000


def _has_negative_quantity() -> Column:
    return null_to_zero("quantity") < 0


def _has_null_key() -> Column:
    return (
        F.col("date").isNull()
        | F.col("store_id").isNull()
        | F.col("product_id").isNull()
    )


def fault_reason_expr() -> Column:
    """Return a sale's rejection reason: 'negative_quantity', 'missing_key', or null if valid."""
    return F.when(_has_negative_quantity(), "negative_quantity").when(
        _has_null_key(), "missing_key"
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the earliest logged row for each transaction id, whether or not it is valid."""
    return deduplicate_by_key(transactions, ["transaction_id"], ["logged_at"])


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Drop invalid rows from already deduplicated sales and trim the store and product ids."""
    valid_df = sales.filter(fault_reason_expr().isNull())
    return valid_df.withColumns(trim_columns(*SERIES_KEY)).select(*SALES_SCHEMA.names)


def clean_sales(transactions: DataFrame) -> DataFrame:
    """Deduplicate, then validate, so a later duplicate never replaces an invalid original."""
    return filter_valid_sales(deduplicate_transactions(transactions))


def get_rejected_sales(transactions: DataFrame) -> DataFrame:
    """Return every raw row that ``clean_sales`` drops, unmodified, with its ``reason``.

    All duplicates are returned, and a malfunctioning POS terminal can resend one id indefinitely.
    To avoid skew, duplicates are first ranked within their block of input rows, and only each
    block's earliest row is ranked across blocks to find the original. Only the few ids with
    duplicate or invalid rows go through these two windows. ``transactions`` should be read
    directly from files, so that block assignment is deterministic across task retries.
    """
    flagged_ids = materialize(
        transactions.groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_copies"),
            F.count(fault_reason_expr()).alias("n_faulty"),
        )
        .filter((F.col("n_copies") > 1) | (F.col("n_faulty") > 0))
    )
    block_id = F.floor(F.monotonically_increasing_id() / _BLOCK_ROWS)
    with_block_id = transactions.withColumn("block", block_id)
    dedup_window = Window.partitionBy("transaction_id", "block").orderBy("logged_at")
    is_earliest = F.row_number().over(dedup_window) == 1
    is_original = F.col("block").isNull() & is_earliest
    return (
        salted_left_join(
            with_block_id, flagged_ids, "transaction_id", "n_copies", ["block"]
        )
        .filter(F.col("n_faulty").isNotNull())
        .withColumn("block", F.when(~is_earliest, F.col("block")))
        .withColumn(
            "reason", F.when(is_original, fault_reason_expr()).otherwise("duplicate")
        )
        .filter(F.col("reason").isNotNull())
        .select(*transactions.columns, "reason")
    )


def daily_sales(sales: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate clean sales by day, store and product, including any ``extra_aggs``.

    Averages are per transaction, not weighted by quantity.
    """
    return sales.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_sales"),
        total("quantity").cast("double").alias("quantity_sold"),
        total(F.col("quantity") * F.col("selling_price")).alias("revenue"),
        F.avg("selling_price").alias("avg_selling_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.max("promotion_flag").alias("promotion_flag"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def aggregate_daily_sales_and_faults(
    transactions: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Compute ``daily_sales`` from raw POS data, plus null-date rows counting ``FAULT_REASONS``.

    A single shuffle by transaction id serves both the totals and the rejection counts. With
    ``n_partitions``, rows are partitioned by series; invalid rows keep their ids to be
    distributed the same way.
    """
    fault = F.col("fault")
    key_cols = {
        "date": F.when(fault.isNull(), F.col("date")),
        **trim_columns(*SERIES_KEY),
    }
    deduped_df = deduplicate_transactions(transactions).withColumn(
        "fault", fault_reason_expr()
    )
    partitioned_df = repartition_by_series(
        deduped_df.withColumns(key_cols), n_partitions
    )
    return daily_sales(
        partitioned_df, **{name: F.count_if(fault == name) for name in FAULT_REASONS}
    )


def count_rejections(transactions: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return a single row with counts of raw rows, distinct ids and rejected rows per reason.

    ``daily_totals`` is the output of ``aggregate_daily_sales_and_faults``.
    """
    counts = daily_totals.agg(
        total("n_sales").alias("n_ids"), *[total(n).alias(n) for n in FAULT_REASONS]
    )
    with_row_count = counts.withColumn(
        "n_rows", transactions.agg(F.count("*")).scalar()
    )
    return with_row_count.withColumn("duplicate", F.col("n_rows") - F.col("n_ids"))


def sparse_history_flag(sale_days: Column) -> Column:
    """Return 1 if a product has sales on fewer than ``MIN_SALE_DAYS`` days."""
    return flag(sale_days < MIN_SALE_DAYS)


def summarize_sales_history(sale_dates: DataFrame) -> DataFrame:
    """Count distinct sale days per product and flag sparse histories.

    A ``sale_dates`` row with a null date includes the product without counting as a sale.
    """
    day_counts = sale_dates.groupBy("product_id").agg(
        F.count_distinct("date").alias("sale_days")
    )
    return day_counts.withColumn(
        "is_sparse_history", sparse_history_flag(F.col("sale_days"))
    )


def build_product_histories(
    sales: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Run ``summarize_sales_history`` for every product in sales, inventory or the catalog.

    ``sales`` may be clean sales or their daily totals; the other two are the raw tables.
    """
    inventory_ids = inventory.select(trim_whitespace("product").alias("product_id"))
    catalog_ids = products.select(trim_whitespace("product_id").alias("product_id"))
    sale_dates = sales.select("product_id", "date")
    return summarize_sales_history(
        sale_dates.unionByName(
            inventory_ids.union(catalog_ids), allowMissingColumns=True
        )
    )
