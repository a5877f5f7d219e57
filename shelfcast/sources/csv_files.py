"""Read and write RFC 4180 CSV files with a header row, preserving values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.ordering import with_running_totals
from shelfcast.schemas import SchemaMismatch
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import require_replaceable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_MAX_ROWS_PER_TASK = 1 << 33


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a directory of CSV files whose names sort in row order."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").csv(
        path, timestampFormat=_TIMESTAMP_FORMAT, **_CSV_OPTIONS
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file under ``path``."""
    return spark.read.csv(path, **_CSV_OPTIONS).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema.

    The first file's header is validated eagerly and the others at scan time. Values that do not
    match their column type fail the read, and empty strings are read as null.

    Multiline files are not splittable, so each is read by a single task. Pass ``multi_line=False``
    to split sources delivered as a few very large files without embedded newlines.
    """
    header = read_csv_header(spark, path)
    if header != schema.names:
        raise SchemaMismatch(f"{path} has the header {header}, not {schema.names}")
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
        **_CSV_OPTIONS,
    )


def with_line_order(df: DataFrame, path: str) -> DataFrame:
    """Add a ``line_order`` sort key that preserves line order regardless of input splits.

    ``df`` must be read directly from the CSV files at ``path``. The key increases with the file
    name, the split's byte offset and the row number within the task. A split has far fewer rows
    than bytes, so the key ranges of adjacent splits never overlap.
    """
    files_df = df.sparkSession.read.format("binaryFile").load(path)
    spans_df = files_df.select(
        "_metadata.file_path", (F.col("length") + _MAX_ROWS_PER_TASK).alias("span")
    )
    file_offsets_df = with_running_totals(spans_df, ["file_path"], ["span"]).select(
        "file_path", (F.col("running_span") - F.col("span")).alias("file_start")
    )
    position_in_file = (
        F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id() % _MAX_ROWS_PER_TASK
    )
    positioned_df = df.select(
        "*", "_metadata.file_path", position_in_file.alias("in_file")
    )
    line_order = (F.col("file_start") + F.col("in_file")).alias("line_order")
    return positioned_df.join(materialize(file_offsets_df), "file_path").select(
        *df.columns, line_order
    )
