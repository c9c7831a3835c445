"""Models learn the same from counted rows as from single ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators import models as M
from cartflow.plans import experiments as X
from cartflow.schemas import BASIC, DAYPART


@pytest.fixture(scope="module")
def features(spark):
    """Made-up feature rows of 4,000 events with few different values."""
    n, price = F.col("id"), F.col("id") * 7 % 30 + 0.5
    hour, day = n * 5 % 24, n * 3 % 7 + 1
    cols = {"row_key": n, "day_of_week": day, "is_weekend_int": day.isin(1, 7).cast("int"), "hour_of_day": hour, "price": price, "log_price": F.log1p(price)}
    cols |= {"is_morning": hour.between(6, 11).cast("int"), "is_evening": hour.between(16, 21).cast("int")}
    bought = (F.pmod(F.xxhash64("id"), F.lit(100)) < 3 * price).cast("int")
    return spark.range(4000).select(bought.alias("label"), *(c.alias(name) for name, c in cols.items())).cache()


def few_single(monkeypatch, most=500):
    """Let tables of more than ``most`` rows be counted."""
    kept = X.kept
    monkeypatch.setattr(X, "kept", lambda *a, **k: kept(*a, **{**k, "most": most}))


def test_counted_rows_stand_for_all(features):
    single = X.prepared(features, BASIC)
    rows = X.kept(features, BASIC, samples=(0.25, 0.5), most=500)
    assert rows.count() < 4000 == M.row_total(rows)
    for held in ("sample_draw < 0.25", "sample_draw >= 0.5 and split_draw < 0.7", "split_draw >= 0.7 and label = 1"):
        assert M.row_total(rows.where(held)) == single.where(held).count()
    rows.unpersist()


def test_quantiles_of_counted_rows_weigh_them(spark):
    rows = spark.range(100).select(F.col("id").cast("double").alias("x"), F.when(F.col("id") < 10, 91).otherwise(1).alias("rows"))
    cuts = M.value_bins(rows, ["x"], 4).getSplitsArray()[0][1:-1]
    assert cuts == [2.0, 5.0, 8.0]  # 1,000 rows, 910 of them below 10


def test_confusion_matrix_counts_every_held_out_row(features, monkeypatch):
    few_single(monkeypatch)
    ev = X.holdout(features, lambda df, cols: M.fit_boosted(df, cols, max_iter=2), BASIC, confusion=True)
    assert sum(ev.cells.values()) == ev.test_rows == 4000 - ev.train_rows == X.split(X.prepared(features, BASIC))[1].count()


def test_model_of_all_counted_rows(features, monkeypatch):
    few_single(monkeypatch)
    model = X.fitted(features, M.fit_tree, DAYPART, all_rows=True)
    assert model.stages[-1].transform(M.PipelineModel(model.stages[:-1]).transform(features)).count() == 4000
    assert sum(M.row_total(M.score_counts(model, features.where(f"label = {k}"))) for k in (0, 1)) == 4000
