"""Test helpers and small corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = ("ba", "ce", "di", "fo", "gu", "la", "mé", "ni", "or", "pu", "sta", "ten")
# Names that could collide with the operators' internal columns.
_CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "count",
    "digest",
    "hash",
    "held_out",
    "host",
    "id",
    "ids",
    "kept",
    "label",
    "length",
    "members",
    "n_shingles",
    "part",
    "path",
    "place",
    "position",
    "ranges",
    "rank",
    "removed",
    "row",
    "rule",
    "salt",
    "score",
    "tokens",
    "vector",
    "a.b",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int = 60) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text`` from a mapping or pairs."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES]
    )


# Covers null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (-7, "One two"),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4, 30_000)),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, "a lesser text"),
    (6, "the greater text"),
    (2**62, "x" * 20_000),
    (None, "no id"),
]
# The same rows, deduplicated to one text per non-null ID.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by ``id_column``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(sample_dir: Path, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``sample_dir``."""
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{sample_dir}/{table_name}.parquet'"
    )
    return connection.sql(query).to_arrow_table()
