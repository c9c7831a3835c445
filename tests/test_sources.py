"""Raw exports read the same from headed CSV and from Parquet; tables round-trip."""

from __future__ import annotations

import os

from cartflow.operators.validation import validate_events
from cartflow.schemas import RAW_COLUMNS
from cartflow.sources.tables import read_raw_export, read_table, table_path, write_table

from compare import assert_same_rows
from conftest import data_dir


def test_csv_and_parquet_exports_validate_alike(spark, scratch):
    src = table_path(data_dir("odd"), "shop_events")
    csv_dir = os.path.join(scratch, "export_csv")
    (
        spark.read.parquet(src)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_dir)
    )
    from_csv = read_raw_export(spark, csv_dir, fmt="csv")
    from_parquet = read_raw_export(spark, src)
    assert from_csv.columns == list(RAW_COLUMNS)
    assert from_csv.count() == from_parquet.count()
    assert_same_rows(validate_events(from_csv).collect(), validate_events(from_parquet).collect())


def test_write_table_replaces_whole_table(spark, scratch):
    out = os.path.join(scratch, "t")
    write_table(spark.range(10).toDF("x"), out)
    write_table(spark.range(3).toDF("x"), out)
    assert sorted(r["x"] for r in read_table(spark, out).collect()) == [0, 1, 2]


def test_row_key_is_file_position(spark):
    df = read_raw_export(spark, table_path(data_dir("sf0.001"), "shop_events"), with_key=True)
    keys = df.select("row_key.file", "row_key.row").collect()
    assert len({(r["file"], r["row"]) for r in keys}) == len(keys)
    assert sorted(r["row"] for r in keys) == list(range(len(keys)))
