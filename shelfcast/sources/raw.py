"""Readers for the raw data directory, which has one Parquet or CSV table named for each source."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import RAW_SCHEMAS, SALES_SCHEMA, cast_to_schema
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv_header, read_csv, with_line_order
from shelfcast.sources.scratch import create_small_dataframe

# Alternative file names accepted for each source.
_ALIASES = {"pos_transactions": ["transactions"]}


class Sources(NamedTuple):
    """The five raw tables used to build the panel."""

    pos_transactions: DataFrame
    inventory: DataFrame
    products: DataFrame
    stores: DataFrame
    external_factors: DataFrame


def read_raw_csv(
    spark: SparkSession, path: str, source_name: str, multi_line: bool = True
) -> DataFrame:
    """Read one source from a CSV file or directory; see ``read_csv``.

    POS transactions may omit ``logged_at``. Such files must have one transaction per line and are
    read in parallel splits. ``logged_at`` is then derived from file name and line order, so
    deduplication can identify the first occurrence of a transaction.
    """
    if (
        source_name == "pos_transactions"
        and read_csv_header(spark, path) == SALES_SCHEMA.names
    ):
        sales_df = with_line_order(
            read_csv(spark, path, SALES_SCHEMA, multi_line=False), path
        )
        return sales_df.select(
            *SALES_SCHEMA.names, F.timestamp_micros("line_order").alias("logged_at")
        )
    return read_csv(spark, path, RAW_SCHEMAS[source_name], multi_line)


def find_source(
    spark: SparkSession, raw_dir: str, source_name: str, formats: Sequence[str]
) -> str:
    """Return a source's first existing path, trying ``formats`` for its name, then its aliases."""
    for stem, suffix in product([source_name, *_ALIASES.get(source_name, [])], formats):
        if files.exists(spark, path := f"{raw_dir}/{stem}.{suffix}"):
            return path
    expected_names = " or ".join(f"{source_name}.{suffix}" for suffix in formats)
    raise FileNotFoundError(f"{raw_dir} holds no {expected_names}")


def read_raw(spark: SparkSession, raw_dir: str, source_name: str) -> DataFrame:
    """Read ``<source_name>.parquet`` with its declared schema, falling back to ``.csv``.

    Either may be a file or a directory. Missing columns raise an error.
    """
    path = find_source(spark, raw_dir, source_name, ["parquet", "csv"])
    if path.endswith(".csv"):
        return read_raw_csv(spark, path, source_name)
    return cast_to_schema(spark.read.parquet(path), RAW_SCHEMAS[source_name], path)


def read_sources(
    spark: SparkSession, raw_dir: str, skipped_sources: Collection[str] = ()
) -> Sources:
    """Read the five panel sources. ``skipped_sources`` are returned empty without being read."""

    def read_source(source_name: str) -> DataFrame:
        if source_name in skipped_sources:
            return create_small_dataframe(spark, [], RAW_SCHEMAS[source_name])
        return read_raw(spark, raw_dir, source_name)

    return Sources(*map(read_source, Sources._fields))
