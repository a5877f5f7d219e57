"""Corpus table readers, and the data cleaning rules shared by all operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ordering import deduplicate_by_key
from shelfcast.sources.scratch import new_scratch_path, scratch_scope


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest content for each id.

    Ids are normally unique. Uniqueness is checked on the id column alone, so the content is
    shuffled only when there are duplicates.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    wrapped = valid_df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    order_by = [F.col("row")[content].desc_nulls_last(), F.to_json("row")]
    return deduplicate_by_key(wrapped, ["id"], order_by).select("row.*")


def prepare_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after applying ``deduplicate_by_id`` and ``sanitize_text``."""
    doc_id = F.col("doc_id").cast("long")
    return deduplicate_by_id(documents).select(doc_id, sanitize_text().alias("text"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a table that grows with the corpus gets one plan at any size."""
    return df.hint("merge")


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by the integer ``bucket``, assigning buckets round-robin to avoid hash skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
