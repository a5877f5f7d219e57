"""Tests for raw source loading, CSV I/O and scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shelfcast.jobs.ingest import load_csv_sources
from shelfcast.operators.sales import clean_sales
from shelfcast.schemas import RAW_SCHEMAS, SALES_SCHEMA, SchemaMismatch
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.raw import read_raw, read_sources
from shelfcast.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.made_up_chain import generate_chain_records
from tests.support import make_timestamp, make_raw_df, make_sale

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_csv_round_trip_preserves_values(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    texts = [
        " pad\t",
        'a "b", c',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\\",
        "#1",
        "null",
        "Zoë 🛒",
    ]
    logged_at = make_timestamp(27, hour=5).replace(microsecond=123456)
    records = [
        make_sale(text, payment_mode=text, selling_price=0.1 + 0.2) for text in texts
    ]
    original_df = make_raw_df(
        spark, "pos_transactions", [*records, make_sale("T", logged_at=logged_at)]
    )

    write_csv(original_df, f"{tmp_path}/pos_transactions.csv")
    loaded_df = read_raw(spark, str(tmp_path), "pos_transactions")
    assert sorted(loaded_df.collect()) == sorted(original_df.collect())


def test_header_mismatch_in_any_file_raises(spark, tmp_path):
    schema = RAW_SCHEMAS["pos_csv_lines"]
    (tmp_path / "a.csv").write_text("file_name,line_no,line\n" + "f,1,x\n" * 50)
    (tmp_path / "b.csv").write_text("line,line_no,file_name\nx,1,f\n")
    with pytest.raises(SchemaMismatch, match="header"):
        read_csv(spark, f"{tmp_path}/b.csv", schema)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_pos_log_without_timestamps_is_deduplicated_by_line_order(spark, tmp_path):
    lines = [
        f"T1,2024-10-07,S1,P1,{quantity},9.5,0,0,C1,Card,9" for quantity in (5, 1, 7)
    ]
    (tmp_path / "transactions.csv").write_text(
        "\r\n".join([",".join(SALES_SCHEMA.names), *lines])
    )
    (sale,) = clean_sales(read_raw(spark, str(tmp_path), "pos_transactions")).collect()
    assert (sale.quantity, sale.hour) == (5, 9)


def test_pos_log_line_order_is_preserved_across_splits_and_files(
    spark, chain, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, df in read_sources(spark, chain)._asdict().items():
        if name != "pos_transactions":
            write_csv(df.limit(5), f"{tmp_path}/{name}.csv")
    # Quantity holds the line index. IDs repeat every 7 lines within each block of 130 lines.
    ids = [f"T{i % 7 + 7 * (i // 130)}" for i in range(1500)]
    lines = [
        f"{id_},2024-10-07,S1,P1,{i},9.5,0,0,C1,Card,9" for i, id_ in enumerate(ids)
    ]
    (tmp_path / "transactions.csv").mkdir()
    for name, file_lines in {
        "a 1": lines[:20],
        "b": lines[20:1480],
        "c": lines[1480:],
    }.items():
        text = "\n".join([",".join(SALES_SCHEMA.names), *file_lines])
        (tmp_path / "transactions.csv" / f"{name}.csv").write_text(text)

    csv_df = read_raw(spark, str(tmp_path), "pos_transactions")
    assert csv_df.select(F.spark_partition_id()).distinct().count() > 10
    load_csv_sources(spark, str(tmp_path), f"{tmp_path}/raw")
    for log_df in (csv_df, read_raw(spark, f"{tmp_path}/raw", "pos_transactions")):
        assert [row.quantity for row in log_df.orderBy("logged_at").collect()] == list(
            range(1500)
        )
        quantity_by_id = dict(
            clean_sales(log_df).select("transaction_id", "quantity").collect()
        )
        assert quantity_by_id == {id_: ids.index(id_) for id_ in set(ids)}


def test_load_csv_sources_writes_and_profiles_sources(spark, chain, tmp_path):
    for name, df in read_sources(spark, chain)._asdict().items():
        write_csv(df, f"{tmp_path}/csv/{name}.csv")
    profile = load_csv_sources(spark, f"{tmp_path}/csv", f"{tmp_path}/raw").collect()

    records = generate_chain_records()
    assert len(profile) == 43
    for source, name, n_rows, n_null, n_distinct in profile:
        non_null_values = [
            row[name] for row in records[source] if row.get(name) not in (None, "")
        ]
        assert (n_rows, n_rows - n_null) == (
            len(records[source]),
            len(non_null_values),
        ), (source, name)
        assert n_distinct == len(set(non_null_values)), (source, name)
    assert read_raw(spark, f"{tmp_path}/raw", "inventory").count() == len(
        records["inventory"]
    )


def test_missing_source_or_column_raises(spark, chain, tmp_path):
    read_raw(spark, chain, "stores").drop("city").write.parquet(
        f"{tmp_path}/stores.parquet"
    )
    with pytest.raises(SchemaMismatch, match="lacks the columns city"):
        read_raw(spark, str(tmp_path), "stores")
    with pytest.raises(FileNotFoundError, match="products"):
        read_raw(spark, str(tmp_path), "products")


def test_read_raw_conforms_source_to_declared_schema(spark, chain, tmp_path):
    drifted_columns = {
        "floor_area_sqft": F.col("floor_area_sqft").cast("long"),
        "note": F.lit("x"),
    }
    read_raw(spark, chain, "stores").withColumns(drifted_columns).write.parquet(
        f"{tmp_path}/stores.parquet"
    )
    assert read_raw(spark, str(tmp_path), "stores").schema == RAW_SCHEMAS["stores"]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(3, numPartitions=1)).inputFiles()[0]

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, write_scratch_file),
        ]
    assert files.exists(spark, unscoped_file) and files.exists(
        spark, write_scratch_file()
    )
    assert not any(files.exists(spark, file) for file in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
