"""Layer tables: partitioned writes, whole-table replacement, monthly reloads."""

from __future__ import annotations

import os

from cartflow.operators.validation import validate_events
from cartflow.plans import layers as L
from cartflow.schemas import RAW_COLUMNS, STORED_VALID_COLUMNS
from cartflow.sources.tables import read_raw_export, read_table, table_path

from conftest import data_dir


def _raw(folder="sf0.001"):
    return table_path(data_dir(folder), "shop_events")


def test_ingest_partitions_by_event_type_and_replaces(spark, scratch):
    out = os.path.join(scratch, "valid")
    L.ingest(spark, _raw(), out)
    first = sorted(map(tuple, L.read_valid_events(spark, out).collect()), key=repr)
    n = len(first)
    assert sorted(d for d in os.listdir(out) if d.startswith("event_type=")) == [
        "event_type=cart",
        "event_type=purchase",
        "event_type=view",
    ]
    L.ingest(spark, _raw(), out)
    again = sorted(map(tuple, L.read_valid_events(spark, out).collect()), key=repr)
    assert len(again) == n and again == first
    assert read_table(spark, out).columns[-1] == "event_type"


def test_refresh_rerun_gives_same_tables(spark, scratch):
    root = os.path.join(scratch, "layers")
    first = {r["layer"]: r["rows"] for r in L.refresh_layers(spark, _raw(), root).collect()}
    assert len(set(first.values())) == 1
    paths = L.layer_paths(root)
    snapshot = read_table(spark, paths["features_daypart"]).collect()
    second = {r["layer"]: r["rows"] for r in L.refresh_layers(spark, _raw(), root).collect()}
    assert second == first
    assert sorted(map(tuple, read_table(spark, paths["features_daypart"]).collect()), key=repr) == sorted(map(tuple, snapshot), key=repr)


def test_monthly_reload_replaces_only_its_month(spark, scratch):
    table = os.path.join(scratch, "monthly")
    checked = read_table(spark, table_path(data_dir("sf0.001"), "checked_events"))
    L.load_month(checked, table, "2024-12")
    L.load_raw_month(spark, _raw(), table, "2025-01")
    once = sorted(map(tuple, L.read_monthly(spark, table).collect()), key=repr)
    n = len(once)
    december_files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(table) for f in fs if "load_month=2024-12" in dp
    )
    mtimes = [os.path.getmtime(f) for f in december_files]
    L.load_raw_month(spark, _raw(), table, "2025-01")
    L.load_raw_month(spark, _raw(), table, "2025-01")
    again_df = L.read_monthly(spark, table)
    again = sorted(map(tuple, again_df.collect()), key=repr)
    assert len(again) == n == checked.count() + validate_events(read_raw_export(spark, _raw())).count()
    assert again == once
    assert [os.path.getmtime(f) for f in december_files] == mtimes
    assert tuple(again_df.columns) == STORED_VALID_COLUMNS


def test_replay_adds_repaired_rows_once(spark, scratch):
    # Made-up rows: six of one slip or two, one with a fault that stays, one that is valid.
    day = "2025-01-05 10:00:00"
    good = [(day, "view", "1.50"), ("2025-01-05T10:00:00Z", "view", None), (f"{day} UTC", " cart ", " 12,50"), (f"{day} UTC", "view", "3,75 "), (day, " view", "2"), (day, "view", "1.50")]
    rows = [*good, (day, "wishlist", "1"), (f"{day} UTC", "view", "1")]
    raw = spark.createDataFrame([(t, k, "1", None, None, "b", p, "7", "s") for t, k, p in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    raw.coalesce(1).write.parquet(scratch + "/raw")
    L.quarantine(spark, scratch + "/raw", scratch + "/rejected")
    L.load_raw_month(spark, scratch + "/raw", scratch + "/valid", "2025-01")
    for _ in range(2):
        L.replay_quarantine(spark, scratch + "/rejected", scratch + "/valid", scratch + "/remaining", "2025-01-replayed")
        assert L.read_monthly(spark, scratch + "/valid").count() == 7
        assert [r["event_type"] for r in spark.read.parquet(scratch + "/remaining").collect()] == ["wishlist"]
    added = L.read_valid_events(spark, scratch + "/valid/load_month=2025-01-replayed").collect()
    assert sorted((r["event_type"], r["price"] or "") for r in added) == [("cart", " 12.50"), ("view", ""), ("view", "1.50"), ("view", "1.50"), ("view", "2"), ("view", "3.75 ")]
