"""Read, overwrite, append to and upsert into Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcast.schemas import DATE, check_schema, build_schema
from shelfcast.session import default_settings
from shelfcast.sources import files
from shelfcast.sources.scratch import create_small_dataframe

# Matches entries written by Spark: markers, checksums, data files and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")
# Upsert journal path, relative to the table root. The leading underscore hides it from scans.
_JOURNAL_PATH = "_journal/rows"
# Shuffle by partition column only if output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 10_000
# Maximum number of open partition writers per task before falling back to a sort-based write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class MissingTableError(FileNotFoundError):
    """Raised when an input table is missing or only partially written."""


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker, which Spark writes last."""
    return files.exists(spark, f"{path}/_SUCCESS")


def _has_data_files(spark: SparkSession, path: str) -> bool:
    return any(
        not name.startswith(("_", ".")) for name in files.list_entry_names(spark, path)
    )


def require_replaceable(
    spark: SparkSession, path: str, allowed_entries: Collection[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than Spark output or ``allowed_entries``.

    This prevents a mistyped output path from overwriting unrelated data.
    """
    for name in files.list_entry_names(spark, path):
        if name not in allowed_entries and not _TABLE_ENTRY_PATTERN.match(name):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}")


def _write(
    rows: DataFrame,
    path: str,
    partition_by: str | None,
    mode: str,
    overwrite_mode: str = "static",
) -> None:
    rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode, partition_by
    )


def _rebalance_by_partition(rows: DataFrame, partition_by: str | None) -> DataFrame:
    # Rebalancing evens out file sizes by splitting skewed partitions and coalescing small ones.
    return rows.hint("rebalance", partition_by) if partition_by else rows


def _has_enough_rows_per_file(rows: DataFrame, partition_by: str) -> bool:
    """Return whether files would average at least ``MIN_FILE_ROWS`` rows without a shuffle."""
    row_counts_df = rows.groupBy(F.spark_partition_id(), partition_by).count()
    return (row_counts_df.agg(F.avg("count")).first()[0] or 0) >= MIN_FILE_ROWS


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    require_replaceable(rows.sparkSession, path)
    _write(_rebalance_by_partition(rows, partition_by), path, partition_by, "overwrite")
    return _scan(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that stages the rows of a non-atomic update for crash recovery."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` as a pending update and read them back."""
        return write_table(rows.select(*self.schema.names), self.path)

    def read(self) -> DataFrame:
        """Read the rows staged by the latest update."""
        return _scan(self.spark, self.path, self.schema)

    def is_pending(self) -> bool:
        """Return whether an update is fully staged but not yet marked as applied."""
        is_applied = files.exists(self.spark, f"{self.path}/_APPLIED")
        return not is_applied and is_write_complete(self.spark, self.path)

    def mark_applied(self) -> None:
        """Mark the staged update as applied."""
        files.create_marker(self.spark, f"{self.path}/_APPLIED")


def _require_no_pending_update(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    if not is_write_complete(spark, path):
        raise MissingTableError(
            f"There is no finished table at {path}; run the job that stores it"
        )
    if Journal(spark, f"{path}/{_JOURNAL_PATH}", schema).is_pending():
        raise MissingTableError(
            f"An update of the table at {path} did not finish; run it again"
        )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a fully written table and validate it against ``schema``."""
    _require_no_pending_update(spark, path, schema)
    if not _has_data_files(spark, path):
        return create_small_dataframe(spark, [], schema)
    return check_schema(spark.read.parquet(path), schema, path)


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that derives it from a row.

    The column must have low cardinality, as with dates or buckets, because its values are listed
    in partition filters.
    """

    column: str
    kind: DataType
    expression: str


BY_DATE = Partitioning("date", DATE, "date")
BY_WEEK = Partitioning("week_start", DATE, "date_sub(date, weekday(date))")


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that is updated incrementally by writing only the affected partitions.

    Unpartitioned tables support only overwrite and append. If ``sorted_by`` is set, the files of
    each write cover disjoint ranges of that column. Concurrent writers are not supported.

    Set ``fed_from_files`` when the input is cheap to rescan. Writes then check the row
    distribution and skip the shuffle by partition column when it offers little benefit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    sorted_by: str | None = None
    fed_from_files: bool = False

    def create_if_missing(self) -> None:
        """Create an empty table if none exists. Raise if the table is partially written."""
        if is_write_complete(self.spark, self.path):
            return
        if _has_data_files(self.spark, self.path):
            raise MissingTableError(
                f"The table at {self.path} is half-written; load it again"
            )
        self.replace(create_small_dataframe(self.spark, [], self.schema))

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of ``rows``."""
        partitions_df = rows.selectExpr(self.partitioning.expression).distinct()
        return [row[0] for row in partitions_df.collect()]

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to ``partitions``."""
        if partitions is not None:
            return self._read_where(F.col(self.partitioning.column).isin(partitions))
        _require_no_pending_update(self.spark, self.path, self.schema)
        return _scan(self.spark, self.path, self.schema)

    def read_from(self, partition: object) -> DataFrame:
        """Read rows whose partition value is greater than or equal to ``partition``."""
        return self._read_where(F.col(self.partitioning.column) >= partition)

    def read_before(self, partition: object) -> DataFrame:
        """Read rows whose partition value is less than ``partition``."""
        return self._read_where(F.col(self.partitioning.column) < partition)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        require_replaceable(self.spark, self.path)
        self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self._write(rows, "append")

    def upsert(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        updated_keys_df: DataFrame | None = None,
    ) -> None:
        """Insert ``changes_df``, replacing existing rows that match on ``key_columns``.

        If most changes are known to be inserts, pass the keys of all the others as
        ``updated_keys_df``. A small key set avoids shuffling the existing rows in the anti join.

        Partition overwrites are not atomic, so a failure could lose existing rows. The new
        partition contents are journaled first so that ``recover`` can complete the overwrite.
        """
        self.recover()
        partitions = self.partitions_of(changes_df)
        if not partitions:
            return
        replaced_keys_df = (
            changes_df if updated_keys_df is None else updated_keys_df
        ).select(*key_columns)
        unchanged_df = self.read(partitions).join(
            replaced_keys_df, list(key_columns), "left_anti"
        )
        self._journal.write(
            unchanged_df.unionByName(changes_df.select(*self.schema.names))
        )
        self.recover()

    def recover(self) -> None:
        """Replay the upsert journal if it is fully written but not yet applied."""
        if self._journal.is_pending():
            self._swap_partitions(self._journal.read())
            self._journal.mark_applied()

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/{_JOURNAL_PATH}", self.schema)

    def _read_where(self, predicate: Column) -> DataFrame:
        _require_no_pending_update(self.spark, self.path, self.schema)
        partition_column, data_type, _ = self.partitioning
        extra_fields = (
            {}
            if partition_column in self.schema.names
            else {partition_column: data_type}
        )
        rows = _scan(self.spark, self.path, build_schema(self.schema, **extra_fields))
        return rows.filter(predicate).drop(*extra_fields)

    def _swap_partitions(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", "dynamic")

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        rows = rows.select(*self.schema.names)
        partition_column = None
        settings = {}
        if self.sorted_by:
            rows = rows.orderBy(self.sorted_by)
        elif self.partitioning is None:
            rows = rows.hint("rebalance")
        else:
            partition_column, _, expression = self.partitioning
            rows = rows.withColumn(partition_column, F.expr(expression))
            if self.fed_from_files and _has_enough_rows_per_file(
                rows, partition_column
            ):
                settings = _CONCURRENT_WRITER_SETTINGS
            else:
                rows = _rebalance_by_partition(rows, partition_column)
        with default_settings(self.spark, settings):
            _write(rows, self.path, partition_column, mode, overwrite_mode)
