"""Incrementally update daily sales totals from a stream of POS transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.sales_store import SalesStore
from shelfcast.operators.sales import deduplicate_transactions
from shelfcast.streaming.landing import create_foreach_batch_writer, start


def start_daily_sales(
    transactions_df: DataFrame,
    sales_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges POS transactions, arriving in log order, into a ``SalesStore``.

    The query is stateless and has no watermark. The ``SalesStore`` index detects duplicates no
    matter how late they arrive, which also makes batch replays after a restart idempotent.
    """
    spark = transactions_df.sparkSession
    sales_store = SalesStore(spark, sales_dir)
    sales_store.create_if_missing()
    writer = create_foreach_batch_writer(
        transactions_df,
        lambda batch_df: sales_store.merge(deduplicate_transactions(batch_df)),
    )
    return start(spark, writer, checkpoint_dir, trigger_interval)
