"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.plans.definitions import get_sql_definition
from shelfcast.schemas import RAW_SCHEMAS
from shelfcast.sources.scratch import create_small_dataframe

MONDAY = dt.date(2024, 10, 7)


def date(day_offset: int) -> dt.date:
    """Return the date ``day_offset`` days after the reference date ``MONDAY``."""
    return MONDAY + dt.timedelta(day_offset)


def make_timestamp(day_offset: int, hour: int = 12) -> dt.datetime:
    return dt.datetime.combine(date(day_offset), dt.time(hour), dt.timezone.utc)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_raw_df(
    spark: SparkSession, source_name: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with a raw source's schema, filling missing fields with null."""
    return create_small_dataframe(spark, records, RAW_SCHEMAS[source_name])


def write_raw(path: Path, source_name: str, records: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(RAW_SCHEMAS[source_name])), path
    )


def make_sale(transaction_id: str, day: int = 0, **overrides) -> dict:
    """Build a raw POS record. Defaults to one unit of P1 in S1 at price 10, logged the same day."""
    defaults = {
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 1,
        "selling_price": 10.0,
    }
    time_fields = {"date": date(day), "logged_at": make_timestamp(day)}
    return {"transaction_id": transaction_id, **defaults, **time_fields, **overrides}


def make_ledger_row(day: int, **overrides) -> dict:
    """Build a raw inventory ledger record. Defaults to an in-stock day for P1 in S1."""
    defaults = {
        "store": "S1",
        "product": "P1",
        "opening": 500,
        "received": 0,
        "closing": 400,
    }
    return {"date": date(day), **defaults, **overrides}


def column(df: DataFrame, name: str, order: str = "date") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def create_duckdb_connection(raw_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load each source in ``raw_dir`` into a table."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.sql(
            f"CREATE TABLE {name} AS SELECT * FROM '{raw_dir}/{name}.parquet'"
        )
    return connection


def run_sql_definition(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the named SQL definition and return the result as an Arrow table."""
    return connection.cursor().sql(get_sql_definition(name)).to_arrow_table()


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(t.to_pylist(), key=_sort_key) for t in (actual, expected))
    ):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
