"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@lru_cache(maxsize=8)
def _get_app_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage.

    Data written there is deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    scratch_dir = _scope_folder.get() or _get_app_scratch_folder(spark)
    return f"{scratch_dir.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block, such as a micro-batch, when it exits."""
    scratch_dir = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.discard()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This avoids recomputing the result for each consumer or after executor loss. It also gives
    Spark accurate size statistics, so an aggregate is broadcast exactly when it is under
    ``spark.sql.autoBroadcastJoinThreshold``, without first shuffling the large side of the join.
    Pass ``spark`` to read the result in a different session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with size statistics from a few records, such as per-model scores."""
    arrow_table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
