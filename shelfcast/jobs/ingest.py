"""Jobs that ingest source files into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.profiling import profile_tables
from shelfcast.session import run_concurrently
from shelfcast.sources.raw import Sources, find_source, read_raw_csv
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_table
from shelfcast.sources.till_exports import (
    broken_lines,
    parse_till_lines,
    readable_sales,
)


def load_csv_sources(
    spark: SparkSession, csv_folder: str, raw_folder: str, multi_line: bool = True
) -> DataFrame:
    """Load the five CSV sources into typed tables in ``raw_folder`` and profile their columns.

    All five headers are validated before any existing table is overwritten.
    """
    source_dfs = {
        name: read_raw_csv(
            spark, find_source(spark, csv_folder, name, ["csv"]), name, multi_line
        )
        for name in Sources._fields
    }
    write_tasks = [
        partial(write_table, df, f"{raw_folder}/{name}.parquet")
        for name, df in source_dfs.items()
    ]
    return profile_tables(dict(zip(source_dfs, run_concurrently(spark, *write_tasks))))


def load_pos_exports(
    lines_df: DataFrame, sales_path: str, quarantine_path: str
) -> DataFrame:
    """Parse POS export lines, write the valid sales and quarantine the malformed lines.

    Returns the parse status and sale fields of every line.
    """
    parsed_df = materialize(parse_till_lines(lines_df))
    write_table(readable_sales(parsed_df), sales_path)
    write_table(broken_lines(parsed_df), quarantine_path)
    return parsed_df.drop("line")
