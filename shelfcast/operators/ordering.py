"""Skew-tolerant deduplication, top-N queries, running totals and exact medians."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import null_to_zero, total
from shelfcast.schemas import DAY_KEY, INT, build_schema
from shelfcast.sources.scratch import materialize, create_small_dataframe

SortOrder = Sequence[Column | str]


def get_latest_date(df: DataFrame) -> dt.date | None:
    """Return the maximum ``date``, or ``None`` if the DataFrame is empty."""
    return df.agg(F.max("date")).first()[0]


def get_late_arriving_keys(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the day keys in ``batch`` dated on or before the latest date in ``existing``.

    Most batch rows are newer, so the result is small. Materializing it gives joins size statistics.
    """
    return materialize(
        batch.filter(F.col("date") <= date_literal(get_latest_date(existing))).select(
            *DAY_KEY
        )
    )


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit on the map side too (a partial WindowGroupLimit), so each task
    shuffles at most ``n`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_n_per_group(df, key_columns, order_by, 1).drop("place")


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows, with their rank in ``place``. Each task emits at most ``n``."""
    top_rows = df.orderBy(*order_by).take(n)
    ranked_rows = [
        {**row.asDict(), "place": rank} for rank, row in enumerate(top_rows, start=1)
    ]
    return create_small_dataframe(
        df.sparkSession, ranked_rows, build_schema(df.schema, place=INT)
    )


def _compute_group_offsets(
    subtotals: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """For each group and partition, compute the sum of preceding partitions and the group total."""
    window = Window.partitionBy(*by).orderBy("slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *by,
        "slice",
        *[
            null_to_zero(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in measures],
    )


def _compute_global_offsets(subtotals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ungrouped offsets and totals on the driver, from at most one row per partition."""
    partition_rows = sorted(subtotals.collect())
    offsets = [{"slice": row.slice} for row in partition_rows]
    column_types = {"slice": INT}
    for name in measures:
        *prefix_sums, grand_total = accumulate(
            (row[name] for row in partition_rows), initial=0
        )
        for offset, prefix_sum in zip(offsets, prefix_sums):
            offset |= {f"running_{name}": prefix_sum, f"total_{name}": grand_total}
        column_types |= dict.fromkeys(
            [f"running_{name}", f"total_{name}"], subtotals.schema[name].dataType
        )
    return create_small_dataframe(
        subtotals.sparkSession, offsets, build_schema(**column_types)
    )


def with_running_totals(
    df: DataFrame, order_by: SortOrder, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<measure>`` (current row included) and ``total_<measure>`` for each measure.

    A window over a whole table, or over one large group, would run in a single task. Instead,
    rows are range-partitioned, and each partition's running sum is offset by the total of the
    preceding partitions. Computing the offsets needs only one row per partition and group.
    ``order_by`` must leave no ties within a group, and the columns in ``by`` must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_key = [*by, "slice"]
    subtotals = partitioned.groupBy(*partition_key).agg(
        *[total(name).alias(name) for name in measures]
    )
    offsets = (
        _compute_group_offsets(subtotals, measures, by)
        if by
        else _compute_global_offsets(subtotals, measures)
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        partitioned.join(offsets, partition_key)
        .withColumns(running_totals)
        .drop("slice")
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, globally or within each group."""
    numbered = with_running_totals(
        df.withColumn("one", F.lit(1)), order_by, ["one"], by
    )
    return numbered.withColumnRenamed("running_one", "position").drop(
        "one", "total_one"
    )


def median_from_frequencies(value_column: str) -> Column:
    """Return an aggregate expression for the exact median of a frequency table.

    Expects one row per distinct value, with its frequency (``n_rows``), cumulative frequency
    (``running_n_rows``) and the total count (``total_n_rows``). Averages the one or two values
    that have at most half of the observations on either side.
    """
    running_count = F.col("running_n_rows")
    total_count = F.col("total_n_rows")
    is_middle = (2 * (running_count - F.col("n_rows")) <= total_count) & (
        2 * running_count >= total_count
    )
    return F.avg(F.when(is_middle, F.col(value_column)))


def compute_exact_medians(
    df: DataFrame, value_column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute each group's ``median`` of non-null values, averaging the middle two if needed.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory; this
    implementation keeps them distributed. ``weight`` names a column of frequency weights.
    """
    counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*by, value_column)
        .agg((F.sum(weight) if weight else F.count("*")).alias("n_rows"))
    )
    running_counts = with_running_totals(counts, [value_column], ["n_rows"], by)
    return running_counts.groupBy(*by).agg(
        median_from_frequencies(value_column).alias("median")
    )
