"""Validation, cleaning, features and reports on a small hand-made export.

The CSV below is made up for the test; each row exercises one rule.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartflow.operators import aggregates as A
from cartflow.operators import users as U
from cartflow.operators.enrichment import enrich_events, feature_table
from cartflow.operators.validation import outcome_counts, quarantine_events, validate_events
from cartflow.sources.tables import read_raw_csv

EDGE_CSV = """row_id,event_time,event_type,product_id,price,user_id
1,2024-01-05 05:59:59 UTC,view,p1,10.00,u1
2,2024-01-05 06:00:00 UTC,VIEW,p1,10.00,u1
3,2024-01-05 11:59:59 UTC,Cart,p1,10.00,u1
4,2024-01-05 12:00:00 UTC,purchase,p1,10.00,u1
5,2024-01-06 15:59:59 UTC,view,p2,,u2
6,2024-01-06 16:00:00 UTC,view,p2,0,u2
7,2024-01-07 21:59:59 UTC,purchase,p2,99.50,u2
8,2024-01-07 22:00:00 UTC,view,p3,,u3
9,2024-01-07 23:00:00 PST,view,p3,,u3
10,junk,view,p1,1.00,u4
11,2024-01-05 10:00:00,view,p1,1.00,u4
12,2024-01-05 10:00:00 UTC,,p1,1.00,u4
13,2024-01-05 10:00:00 UTC,view,,1.00,u4
14,2024-01-05 10:00:00 UTC,view,p1,1.00,
15,2024-01-05 10:00:00 UTC,signup,p1,1.00,u4
16,2024-01-05 10:00:00 UTC, view,p1,1.00,u4
17,2024-01-05 10:00:00 UTC,view,p1,-1.50,u4
18,2024-01-05 10:00:00 UTC,view,p1,-0.50,u4
19,2024-01-05 10:00:00 UTC,view,p1,abc,u4
20,2024-01-05 10:00:00 UTC,view,p1,NaN,u4
"""


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "edge.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _raw(spark, scratch, text=EDGE_CSV):
    return read_raw_csv(spark, _write(scratch, text))


def _ids(df, cond=None):
    if cond is not None:
        df = df.where(cond)
    return sorted(int(r["row_id"]) for r in df.select("row_id").collect())


def test_validation_keeps_rows_one_to_nine(session, scratch):
    valid = validate_events(_raw(session, scratch))
    assert _ids(valid) == list(range(1, 10))
    row9 = valid.where(F.col("row_id") == "9").select(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert row9 == "2024-01-08 07:00:00"
    assert sorted(valid.columns) == sorted(_raw(session, scratch).columns)


def test_rejects_and_valid_cover_every_row(session, scratch):
    raw = _raw(session, scratch)
    rejected = quarantine_events(raw)
    assert sorted(_ids(rejected) + _ids(validate_events(raw))) == list(range(1, 21))
    reasons = {int(r["row_id"]): r["reason"] for r in rejected.collect()}
    assert reasons == {
        10: "bad_event_time",
        11: "bad_event_time",
        12: "missing_event_type",
        13: "missing_product_id",
        14: "missing_user_id",
        15: "bad_event_type",
        16: "bad_event_type",
        17: "bad_price",
        18: "bad_price",
        19: "bad_price",
        20: "bad_price",
    }
    counts = {r["outcome"]: r["rows"] for r in outcome_counts(raw).collect()}
    assert counts["valid"] == 9 and sum(counts.values()) == 20


def test_calendar_flags_and_features(session, scratch):
    cleaned = enrich_events(validate_events(_raw(session, scratch)), dayparts=True, keep=("row_id",))
    assert _ids(cleaned, F.col("is_weekend")) == [5, 6, 7, 8]
    assert _ids(cleaned, F.col("is_morning") == 1) == [2, 3, 9]
    assert _ids(cleaned, F.col("is_evening") == 1) == [6, 7]
    assert cleaned.where((F.col("is_morning") == 1) & (F.col("is_evening") == 1)).count() == 0
    features = feature_table(cleaned, dayparts=True, keep=("row_id",))
    assert _ids(features, F.col("label") == 1) == [4, 7]
    assert _ids(features, F.col("log_price") == 0.0) == [5, 6, 8, 9]
    assert features.where(F.col("price").isNull()).count() == 3


def test_funnel_and_users(session, scratch):
    cleaned = enrich_events(validate_events(_raw(session, scratch)))
    f = A.funnel_rates(cleaned).first()
    assert (f["num_views"], f["num_carts"], f["num_purchases"]) == (6, 1, 2)
    assert f["view_to_cart_rate"] == pytest.approx(16.6667, abs=1e-4)
    assert f["cart_to_purchase_rate"] == pytest.approx(200.0)
    assert f["view_to_purchase_rate"] == pytest.approx(33.3333, abs=1e-4)
    users = {r["user_id"]: r for r in U.user_profile(cleaned).collect()}
    u1, u2, u3 = users["u1"], users["u2"], users["u3"]
    assert (u1["total_events"], u1["num_views"], u1["num_carts"], u1["num_purchases"]) == (4, 2, 1, 1)
    assert (u1["avg_price"], u1["max_price"], u1["weekend_ratio"], u1["purchase_rate"]) == (10.0, 10.0, 0.0, 0.25)
    assert (u2["total_events"], u2["num_carts"], u2["avg_price"], u2["max_price"]) == (3, 0, 49.75, 99.5)
    assert u2["weekend_ratio"] == 1.0 and u2["purchase_rate"] == pytest.approx(1 / 3)
    assert u3["avg_price"] is None and u3["max_price"] is None and u3["weekend_ratio"] == 0.5


def test_header_only_gives_zero_counts(session, scratch):
    header = EDGE_CSV.splitlines()[0] + "\n"
    cleaned = enrich_events(validate_events(_raw(session, scratch, header)))
    f = A.funnel_rates(cleaned).first()
    assert tuple(f) == (0, 0, 0, 0.0, 0.0, 0.0)
    assert A.row_count(cleaned).first()[0] == 0


def test_single_user_without_carts(session, scratch):
    cleaned = enrich_events(validate_events(_raw(session, scratch))).where(F.col("user_id") == "u2")
    f = A.funnel_rates(cleaned).first()
    assert f["num_carts"] == 0 and f["cart_to_purchase_rate"] == 0.0
    assert f["view_to_purchase_rate"] == pytest.approx(50.0)


def test_repeated_row_counts_twice(session, scratch):
    lines = EDGE_CSV.splitlines()
    text = "\n".join(lines + [lines[1]]) + "\n"
    cleaned = enrich_events(validate_events(_raw(session, scratch, text)))
    assert A.funnel_counts(cleaned).first()["num_views"] == 7


def test_time_parsing_ignores_session_zone(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        cleaned = enrich_events(validate_events(_raw(spark, scratch)), dayparts=True, keep=("row_id",))
        hours = {int(r["row_id"]): r["hour_of_day"] for r in cleaned.collect()}
        assert hours[1] == 5 and hours[9] == 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
