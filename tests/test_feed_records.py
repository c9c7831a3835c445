"""Feed records: long quoted fields, and files that land in partition order."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from cartflow.plans import layers


def test_reload_replaces_the_whole_month(spark, scratch):
    # Made-up events: the reload has no cart row.
    row = "select timestamp'2025-01-01' event_time, 'p' product_id, 'c' category_id, 'd' category_code, 'b' brand, '1' price, 'u' user_id, 's' user_session, '{}' event_type"
    view, cart = (spark.sql(row.format(t)) for t in ("view", "cart"))
    layers.load_month(view.union(cart), f"{scratch}/t", "2025-01")
    layers.load_month(view, f"{scratch}/t", "2024-12")
    layers.load_month(view, f"{scratch}/t", "2025-01")
    assert [r[0] for r in layers.read_monthly(spark, f"{scratch}/t").select("event_type").collect()] == ["view", "view"]


def test_export_without_valid_rows(spark, scratch):
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/shop_events.parquet").where(F.lit(False))
    empty.write.parquet(f"{scratch}/raw")
    counts = layers.refresh_layers(spark, f"{scratch}/raw", f"{scratch}/layers").collect()
    assert [r["rows"] for r in counts] == [0] * 5
