"""The registered model reports and previews agree with what they summarise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.operators import models as M
from cartflow.operators.sampling import split_column
from cartflow.plans import batch_jobs as B
from cartflow.plans import experiments as X
from cartflow.plans import model_jobs as MJ
from cartflow.plans.forecast import forecast_buyers
from cartflow.plans.inputs import feature_rows, merged_events
from cartflow.schemas import BASIC, DAYPART

from conftest import data_dir

FOLDER = "sf0.01"


@pytest.mark.parametrize(
    "report,terms,section,column",
    [
        (MJ.logistic_coefficient_report, MJ.logistic_coefficients, "coefficient", "coefficient"),
        (MJ.tree_importance_report, MJ.tree_importances, "importance", "importance"),
    ],
    ids=["logistic", "tree"],
)
def test_reports_hold_terms_and_rates(spark, report, terms, section, column):
    d = data_dir(FOLDER)
    got = {(r["section"], r["item"]): (r["value"], r["events"]) for r in report(spark, d).collect()}
    model = {r["feature"]: r[column] for r in terms(spark, d).collect()}
    assert set(model) == set(DAYPART) == {item for s, item in got if s == section}
    assert all(got[section, f][0] == pytest.approx(v, rel=1e-6, abs=1e-9) for f, v in model.items())
    assert 0.5 <= got["auc", "test"][0] <= 1
    for flag, job in (("is_weekend", B.purchase_rate_by_weekend), ("is_morning", B.purchase_rate_by_morning), ("is_evening", B.purchase_rate_by_evening)):
        rates = {(f"purchase_rate_by_{flag}", str(r[0]).lower()): (pytest.approx(r["purchase_rate"]), r["events"]) for r in job(spark, d).collect()}
        assert {k: v for k, v in got.items() if k[0] == f"purchase_rate_by_{flag}"} == rates


def test_comparison_shares_one_split(spark):
    rows = {r["model"]: r for r in MJ.model_comparison(spark, data_dir(FOLDER)).collect()}
    assert len(rows) == 7 and len({r["test_rows"] for r in rows.values()}) == 1
    assert rows["logistic_basic"]["auc"] > rows["logistic_hour"]["auc"]
    alone = MJ.tree_basic_model(spark, data_dir(FOLDER)).first()
    assert rows["tree_basic"]["test_rows"] == alone["test_rows"]


def test_confusion_cells_cover_the_held_out_rows(spark):
    d = data_dir(FOLDER)
    matrix = MJ.boosted_confusion_matrix(spark, d).collect()
    held_out = MJ.boosted_basic_model(spark, d).first()["test_rows"]
    assert sum(r["predicted_0"] + r["predicted_1"] for r in matrix) == held_out
    # A tree in place of the boosted trees: the curve is built alike and fits faster.
    curve = X.learning_curve(feature_rows(spark, d, dayparts=False), M.fit_tree, BASIC, fractions=(0.5, 1.0), confusion=True).collect()
    assert curve[-1]["tn"] + curve[-1]["fp"] + curve[-1]["fn"] + curve[-1]["tp"] == held_out


def test_approximate_distinct_users(spark):
    d = data_dir(FOLDER)
    users = {"view": "num_views", "cart": "num_carts", "purchase": "num_purchases"}
    activity = B.user_activity(spark, d).cache()
    for r in B.approx_distinct_users_by_type(spark, d).collect():
        exact = activity.where(f"{users[r[0]]} > 0").count()
        assert r[1] == pytest.approx(exact, rel=0.05, abs=2)
    activity.unpersist()


def test_preview_is_the_earliest_events(spark):
    times = [r["event_time"] for r in B.preview_events(spark, data_dir(FOLDER)).collect()]
    assert len(times) == 20 and times == sorted(times)


def test_hour_tree_is_a_baseline(spark):
    (got,) = MJ.tree_hour_baseline(spark, data_dir(FOLDER)).collect()
    assert 0.5 <= got["auc"] < MJ.tree_basic_model(spark, data_dir(FOLDER)).first()["auc"] and got["time_seconds"] > 0


def test_depth_is_chosen_on_training_rows_only(spark):
    features = feature_rows(spark, data_dir(FOLDER))
    got = X.tune_depth(features, BASIC, depths=(5, 3), fit=M.fit_tree).collect()
    assert [r["max_depth"] for r in got] == [3, 5] and [r["chosen"] for r in got].count(True) == 1
    best = max(got, key=lambda r: r["mean_auc"])
    assert best["chosen"] and best["test_auc"] > 0.55 and all(r["test_auc"] is None for r in got if not r["chosen"])
    flipped = features.withColumn("label", F.when(split_column() == "test", 1 - F.col("label")).otherwise(F.col("label")))
    assert [(r["mean_auc"], r["chosen"]) for r in X.tune_depth(flipped, BASIC, depths=(3, 5), fit=M.fit_tree).collect()] == [(r["mean_auc"], r["chosen"]) for r in got]


def test_forecast_learns_from_training_users_only(spark, scratch):
    events = merged_events(spark, data_dir(FOLDER)).cache()
    got = {r["user_id"]: r for r in forecast_buyers(events, scratch + "/a", dt.date(2024, 12, 1)).collect()}
    assert len(got) == events.where("event_time < '2025-01-01'").select("user_id").distinct().count()
    train = sum(r["split"] == "train" for r in got.values())
    assert abs(train - 0.7 * len(got)) <= 4 * (0.21 * len(got)) ** 0.5 + 1
    assert spark.read.parquet(scratch + "/a/accuracy").first()[0] > 0.55
    assert spark.read.parquet(scratch + "/a/upcoming").where("purchase_probability between 0 and 1").count() > 0
    test_users = [u for u, r in got.items() if r["split"] == "test"]
    changed = events.where(~(F.col("user_id").isin(test_users) & (F.col("event_time") >= "2025-01-01")))
    again = {r["user_id"]: r["purchase_probability"] for r in forecast_buyers(changed, scratch + "/b", dt.date(2024, 12, 1)).collect()}
    assert all(again[u] == pytest.approx(r["purchase_probability"], abs=1e-6) for u, r in got.items())
    assert forecast_buyers(events.where("false"), scratch + "/c", dt.date(2024, 12, 1)).count() == 0
    events.unpersist()
