"""Helpers for streaming from a landing directory and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.schemas import RAW_SCHEMAS
from shelfcast.session import default_settings
from shelfcast.sources.scratch import materialize, scratch_scope

# Streaming state is limited to one row per series. RocksDB keeps it off-heap, and changelog
# checkpointing persists only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir``, oldest first, using the source's raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[source_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def create_foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Create an update-mode writer that calls ``process_batch`` on each micro-batch.

    Aggregations emit only changed rows. A batch may be replayed after a restart, so
    ``process_batch`` must be idempotent. Each batch is materialized and read back in the caller's
    session, because adaptive query execution is disabled in the stream's own session.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark))

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_dir``, which must be on shared storage.

    The query polls for new files every ``trigger_interval``, such as '5 minutes'. Without an
    interval, it processes all available files and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(spark, _STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
