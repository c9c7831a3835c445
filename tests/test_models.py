"""Models on a planted purchase signal, the exact AUC, and degenerate labels.

The real label is replaced by a keyed draw that depends on the evening flag
and on cheap prices, so a model that learns must beat the planted floors.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartflow.operators import models as M
from cartflow.operators.metrics import roc_auc
from cartflow.operators.sampling import uniform_draw
from cartflow.plans import experiments as X
from cartflow.plans.inputs import KEY, feature_rows
from cartflow.schemas import BASIC, DAYPART, HOUR

from conftest import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    rows = feature_rows(spark, data_dir("sf0.01"), dayparts=True)
    chance = 0.05 + 0.5 * F.col("is_evening") + 0.4 * (F.coalesce(F.col("price"), F.lit(0.0)) < 20).cast("int")
    return rows.withColumn("label", (uniform_draw(KEY, "label") < chance).cast("int"))


@pytest.mark.parametrize(
    "fit,cols,floor",
    [
        (M.fit_logistic, BASIC, 0.73),
        (M.fit_tree, BASIC, 0.78),
        (M.fit_boosted, BASIC, 0.78),
        (M.fit_logistic, DAYPART, 0.78),
        (M.fit_tree, DAYPART, 0.78),
    ],
    ids=["logistic_basic", "tree_basic", "boosted_basic", "logistic_daypart", "tree_daypart"],
)
def test_models_recover_planted_signal(planted, fit, cols, floor):
    ev = X.holdout(planted, fit, cols)
    assert ev.auc >= floor
    assert ev.train_rows + ev.test_rows == planted.count()


def test_full_models_beat_hour_baselines(planted):
    full = X.holdout(planted, M.fit_logistic, DAYPART).auc
    hour = X.holdout(planted, lambda df, c: M.fit_logistic(df, c, scale=False), HOUR).auc
    assert full > hour


def test_coefficients_and_importances(spark, planted):
    ev = X.holdout(planted, M.fit_logistic, DAYPART)
    coefs = {r["feature"]: r["coefficient"] for r in M.coefficients(ev.model, DAYPART, spark).collect()}
    assert set(coefs) == set(DAYPART) and coefs["is_evening"] > 0
    tree = X.holdout(planted, M.fit_tree, DAYPART)
    imps = M.importances(tree.model, DAYPART, spark).collect()
    assert sum(r["importance"] for r in imps) == pytest.approx(1.0)
    top = {r["feature"]: r["importance"] for r in imps}
    assert top["is_evening"] + top["hour_of_day"] + top["price"] + top["log_price"] > 0.8
    ordered = [r["importance"] for r in imps]
    assert ordered == sorted(ordered, reverse=True)


def test_learning_curve_rows_and_bounds(planted):
    curve = X.learning_curve(planted, M.fit_tree, BASIC).collect()
    n = planted.count()
    assert [r["data_fraction"] for r in curve] == [0.25, 0.5, 0.75, 1.0]
    for r in curve:
        assert abs(r["train_rows"] - 0.7 * r["data_fraction"] * n) <= 4 * n**0.5 + 1
        assert 0.0 <= r["auc"] <= 1.0 and r["time_seconds"] > 0


def test_exact_auc_counts_ties_half(spark):
    rnd = random.Random(11)
    # Made-up scores with heavy ties.
    rows = [(float(rnd.randint(0, 9)), int(rnd.random() < 0.3)) for _ in range(3000)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    df = spark.createDataFrame(rows, "score double, label int")
    assert roc_auc(df, "score") == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert roc_auc(df.where("label = 0"), "score") is None


def test_rare_label_tree_collapses(spark):
    # Made-up rows: one binary feature, 1% positives in one half and 10% in the other.
    rows = [(i % 2, int((i // 2) % 100 < (10 if i % 2 else 1))) for i in range(20000)]
    df = spark.createDataFrame(rows, "x int, label int").withColumn("x", F.col("x").cast("double"))
    tree = M.fit_tree(df, ["x"])
    imps = M.importances(tree, ["x"], spark).first()["importance"]
    assert imps == 0.0
    assert roc_auc(M.score(tree, df), "probability") == pytest.approx(0.5)
    lr = M.fit_logistic(df, ["x"])
    assert roc_auc(M.score(lr, df), "probability") > 0.65


def test_raw_prediction_scores_rank_leaf_counts(planted):
    by_probability = X.holdout(planted, M.fit_tree, DAYPART).auc
    by_raw = X.holdout(planted, M.fit_tree, DAYPART, score_col="rawPrediction").auc
    assert 0.0 <= by_raw <= 1.0
    assert by_probability > by_raw


def test_boosted_trees_learn_from_bounded_lots(spark):
    # Made-up rows: purchases depend on one of 500 prices and on the hour.
    rows = spark.range(60_000).select((F.col("id") % 500).cast("double").alias("price"), (F.col("id") % 24).cast("int").alias("hour"))
    rows = rows.withColumn("label", (F.col("price") + 4 * F.col("hour") < 200).cast("int")).persist()
    bins = M.value_bins(rows, ["price", "hour"], 32)
    assert [len(s) - 1 for s in bins.getSplitsArray()] == [32, 24]
    for most, largest in ((1 << 17, 1), (5_000, 12)):
        dealt = M.lots(bins.transform(rows), bins.getOutputCols(), "label", most).agg(F.count("*"), F.sum("weight"), F.max("weight")).first()
        assert dealt[0] <= most + 2 * 32 * 24 and dealt[1] == pytest.approx(60_000) and dealt[2] <= largest
    model = M.fit_boosted(rows, ["price", "hour"], max_iter=5, most=5_000)
    counted = M.score_counts(model, rows)
    assert counted.agg(F.sum("rows")).first()[0] == 60_000
    assert roc_auc(counted, "score", weight_col="rows") == pytest.approx(roc_auc(M.score(model, rows)), abs=1e-12) and roc_auc(counted, "score", weight_col="rows") > 0.97
    rows.unpersist()
