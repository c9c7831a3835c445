"""Feature vectors and scaling against a brute-force computation of the same numbers."""

from __future__ import annotations

import pytest

from cartflow.operators.vectors import feature_ranges, model_inputs, scale_features
from cartflow.plans import batch_jobs as B
from cartflow.plans import model_jobs as MJ
from cartflow.plans.inputs import feature_rows
from cartflow.schemas import BASIC

from conftest import data_dir


def test_scaled_features_match_min_max_formula(spark):
    folder = data_dir("odd")
    rows = model_inputs(feature_rows(spark, folder, with_key=False), BASIC).collect()
    lo = {c: min(float(r[c]) for r in rows) for c in BASIC}
    hi = {c: max(float(r[c]) for r in rows) for c in BASIC}

    def scaled(r):
        return [0.5 if hi[c] == lo[c] else (float(r[c]) - lo[c]) / (hi[c] - lo[c]) for c in BASIC]

    want = sorted((r["label"], tuple(round(v, 9) for v in scaled(r))) for r in rows)
    got = sorted((r["label"], tuple(round(v, 9) for v in r["features"])) for r in B.scaled_features(spark, folder).collect())
    assert got == want
    assert all(0.0 <= v <= 1.0 for _, vec in got for v in vec)


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(0, 1.0, 3.0), (1, 1.0, 5.0)], "label int, a double, b double")
    out = [r["features"] for r in scale_features(df, df, ["a", "b"], as_array=True).orderBy("label").collect()]
    assert out == [[0.5, 0.0], [0.5, 1.0]]
    ranges = {r["feature"]: (r["position"], r["min_value"], r["max_value"]) for r in feature_ranges(df, ["a", "b"]).collect()}
    assert ranges == {"a": (0, 1.0, 1.0), "b": (1, 3.0, 5.0)}


def test_missing_price_modes(spark):
    df = spark.createDataFrame([(0, None), (1, 2.0)], "label int, price double")
    assert [r["price"] for r in model_inputs(df, ["price"]).orderBy("label").collect()] == [0.0, 2.0]
    assert model_inputs(df, ["price"], missing="drop").count() == 1
    with pytest.raises(ValueError):
        model_inputs(df, ["price"], missing="mean")


def test_scored_rows_are_the_test_split(spark):
    folder = data_dir("sf0.001")
    scored = MJ.score_held_out_events(spark, folder)
    split = B.train_test_split(spark, folder)
    n_test = split.where("split = 'test'").count()
    assert scored.count() == n_test
    probs = [r["probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert scored.where("(probability > 0.5) != (prediction = 1.0)").count() == 0
