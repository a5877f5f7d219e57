"""Data skew handling: a salted lookup join and skew-aware partitioning by series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero, total
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.scratch import materialize

# A key with more rows than this is split into partitions of about this size.
ROWS_PER_PART = 500_000
# Partitions with fewer rows than this are not worth the task overhead.
_LEAST_PART_ROWS = 50_000
# Series are hashed into this many buckets; an oversized bucket indicates a hot series.
_SERIES_BUCKETS = 4096


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``lookup_df``, whose ``count_col`` holds each key's row count in ``rows``.

    A hot key's rows are salted with a hash of ``spread_by``, and its lookup row is replicated for
    each salt. Adaptive query execution would not split that key when the next step groups or
    windows by it too, because that step reuses the join's partitioning. Without hot keys this
    falls back to a plain join, which preserves that reuse.

    Every hot key is salted. The hot keys are materialized as a table with at most one row per
    ``ROWS_PER_PART`` input rows, which Spark broadcasts only once its size is known.
    """
    n_salts = F.ceil(F.col(count_col) / ROWS_PER_PART)
    hot_keys = lookup_df.filter(F.col(count_col) > ROWS_PER_PART).select(
        key, n_salts.alias("n_parts")
    )
    if hot_keys.isEmpty():
        return rows.join(lookup_df.drop(count_col), key, "left")

    salt = F.pmod(F.xxhash64(*spread_by), F.coalesce("n_parts", F.lit(1)))
    all_salts = F.explode(F.sequence(F.lit(0), F.greatest(n_salts, F.lit(1)) - 1))
    salted_df = rows.join(materialize(hot_keys), key, "left").withColumn("salt", salt)
    replicated_df = lookup_df.withColumn("salt", all_salts)
    return salted_df.join(replicated_df, [key, "salt"], "left").drop(
        "salt", "n_parts", count_col
    )


def estimate_series_partitions(
    inventory: DataFrame, transactions: DataFrame
) -> int | None:
    """Estimate the partition count for repartitioning raw inventory and transactions by series.

    Returns ``None`` if a series is too large for one partition, e.g. when a feed repeats a row.
    """
    ids = inventory.select("store", "product").union(transactions.select(*SERIES_KEY))
    buckets = ids.groupBy(F.pmod(F.hash(*ids.columns), F.lit(_SERIES_BUCKETS))).count()
    n_rows, max_bucket_rows = buckets.agg(
        total("count"), null_to_zero(F.max("count"))
    ).first()
    if max_bucket_rows - n_rows / _SERIES_BUCKETS > ROWS_PER_PART:
        return None
    n_cores = inventory.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * ROWS_PER_PART))
    return max(min(n_waves * n_cores, n_rows // _LEAST_PART_ROWS), 1)


def repartition_by_series(rows: DataFrame, n_partitions: int | None) -> DataFrame:
    """Repartition by series key so that later per-day and per-series steps avoid a shuffle.

    ``n_partitions`` comes from ``estimate_series_partitions``. If it is ``None``, the input is
    returned unchanged, and each step reduces the data map-side before its own shuffle.
    """
    return rows.repartition(n_partitions, *SERIES_KEY) if n_partitions else rows
