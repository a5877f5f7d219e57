"""Maintain stock positions and stockout alerts from a possibly out-of-order inventory stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.dimensions import clean_products, clean_stores
from shelfcast.operators.ledger import RAW_ID_COLUMNS, is_stockout, standardize_ledger
from shelfcast.schemas import (
    BOOLEAN,
    DATE,
    DAY_KEY,
    INT,
    SERIES_KEY,
    STRING,
    build_schema,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import BY_WEEK, Partitioning, StoredTable
from shelfcast.streaming.landing import create_foreach_batch_writer, start

_POSITIONS_SCHEMA = build_schema(
    store_id=STRING,
    product_id=STRING,
    last_date=DATE,
    closing_stock=INT,
    reorder_lvl=INT,
    lead_days=INT,
    needs_reorder=BOOLEAN,
    last_stockout_date=DATE,
)
_ALERTS_SCHEMA = build_schema(
    date=DATE,
    store_id=STRING,
    product_id=STRING,
    city=STRING,
    store_type=STRING,
    category=STRING,
    supplier_id=STRING,
)
# Hash-partition positions by store ID so that a single store's file rewrites only one partition.
_BY_STORE_BUCKET = Partitioning("store_bucket", INT, "pmod(hash(store_id), 32)")


def _positions_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _POSITIONS_SCHEMA, _BY_STORE_BUCKET)


def stock_positions(inventory_df: DataFrame) -> DataFrame:
    """Return the latest ledger record and last stockout date for each series.

    Accepts batch or streaming input. Only min and max aggregates are used, so duplicates and
    arrival order do not affect the result.
    """
    sort_keys = [(-F.unix_date("date")).alias("age"), *RAW_ID_COLUMNS]
    value_columns = ["date", "closing_stock", "reorder_lvl", "lead_days"]
    latest_record = F.col("newest")
    return (
        standardize_ledger(inventory_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(F.struct(*sort_keys, *value_columns)).alias("newest"),
            F.max(F.when(is_stockout(), F.col("date"))).alias("last_stockout_date"),
        )
        .select(
            *SERIES_KEY,
            latest_record.date.alias("last_date"),
            "newest.closing_stock",
            "newest.reorder_lvl",
            "newest.lead_days",
            (latest_record.closing_stock <= latest_record.reorder_lvl).alias(
                "needs_reorder"
            ),
            "last_stockout_date",
        )
    )


def start_stock_positions(
    inventory_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the latest position per series into the table at ``path``."""
    spark = inventory_df.sparkSession
    table = _positions_table(spark, path)
    table.create_if_missing()
    writer = create_foreach_batch_writer(
        stock_positions(inventory_df),
        lambda batch_df: table.upsert(batch_df, SERIES_KEY),
    )
    return start(spark, writer, checkpoint_dir, trigger_interval)


def read_stock_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read the stock positions as of the latest micro-batch."""
    return _positions_table(spark, path).read()


def _alerts_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _ALERTS_SCHEMA, BY_WEEK)


def start_stockout_alerts(
    inventory_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one alert per series and stockout date to the table at ``path``.

    The query is stateless and has no watermark. An alert's date determines its partition, so each
    micro-batch is deduplicated against only the weekly partitions it affects.
    """
    spark = inventory_df.sparkSession
    table = _alerts_table(spark, path)
    table.create_if_missing()
    stores_df, products_df = materialize(clean_stores(stores_df)), materialize(
        clean_products(products_df)
    )

    def append_new_alerts(batch_df: DataFrame) -> None:
        existing_alerts_df = table.read(table.partitions_of(batch_df))
        new_alerts_df = batch_df.distinct().join(
            existing_alerts_df, DAY_KEY, "left_anti"
        )
        table.append(
            new_alerts_df.join(stores_df, "store_id", "left").join(
                products_df, "product_id", "left"
            )
        )

    stockouts_df = (
        standardize_ledger(inventory_df).filter(is_stockout()).select(*DAY_KEY)
    )
    return start(
        spark,
        create_foreach_batch_writer(stockouts_df, append_new_alerts),
        checkpoint_dir,
        trigger_interval,
    )


def read_stockout_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all stockout alerts written so far."""
    return _alerts_table(spark, path).read()
