"""Model experiments: held-out evaluation, baselines, learning curves, comparisons.

Each experiment persists its feature rows once, with the draws that sampling
and splitting filter on; of large tables, equal rows are counted first. It fits, scores the held-out rows, takes the exact ROC
AUC of the purchase probability, and releases what it cached in ``finally``. Times cover fitting, scoring and evaluation. Results
are a handful of numbers per run, built into small DataFrames.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators import models as M
from cartflow.operators.aggregates import confusion_cells
from cartflow.operators.metrics import roc_auc
from cartflow.operators.sampling import DEFAULT_SEED, KEY_COLUMN, LEARNING_FRACTIONS, SAMPLE_SALT, SPLIT_SALT, uniform_draw
from cartflow.operators.vectors import model_inputs
from cartflow.schemas import BASIC, BOOSTED_CURVE_SCHEMA, CURVE_SCHEMA, DAYPART, HOUR

#: Models of a cross-validation that are fitted at the same time.
PARALLEL_FITS = 4

Fit = Callable[[DataFrame, Sequence[str]], PipelineModel]


@dataclass
class Evaluation:
    """Outcome of one fit on training rows and evaluation on held-out rows."""

    model: PipelineModel
    train_rows: int
    test_rows: int
    auc: float | None
    seconds: float
    cells: dict | None = None


def evaluate(
    train: DataFrame,
    test: DataFrame,
    fit: Fit,
    features: Sequence[str],
    confusion: bool = False,
    score_col: str = "probability",
) -> Evaluation:
    """Fit on ``train``, score ``test``, and take AUC (and confusion cells) on it.

    Both are read several times; the caller persists them, or the table that
    they are filtered from.
    """
    n_train = M.row_total(train)
    start = time.perf_counter()
    model = fit(train, features)
    scored = M.score_counts(model, test, score_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        auc = roc_auc(scored, score_col="score", weight_col="rows")
        cells = confusion_cells(scored, weight_col="rows").first().asDict() if confusion else None
        seconds = time.perf_counter() - start
        n_test = scored.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        return Evaluation(model, n_train, n_test, auc, max(seconds, 1e-9), cells)
    finally:
        scored.unpersist()


#: Each row's draws for sampling and for splitting, kept beside its features.
SAMPLE_DRAW, SPLIT_DRAW = "sample_draw", "split_draw"
TRAIN_SHARE = 0.7


def drawn(features: DataFrame, cols: Sequence[str], seed: int = DEFAULT_SEED, missing: str = "zero") -> DataFrame:
    """Model inputs for ``cols`` with each row's draws."""
    if KEY_COLUMN in features.columns:
        draws = [uniform_draw(KEY_COLUMN, salt, seed).alias(name) for salt, name in ((SAMPLE_SALT, SAMPLE_DRAW), (SPLIT_SALT, SPLIT_DRAW))]
    else:
        draws = [F.rand(seed).alias(SAMPLE_DRAW), F.rand(seed + 1).alias(SPLIT_DRAW)]
    return model_inputs(features.select("*", *draws), cols, missing=missing, keep=[SAMPLE_DRAW, SPLIT_DRAW])


def prepared(features: DataFrame, cols: Sequence[str], seed: int = DEFAULT_SEED, missing: str = "zero") -> DataFrame:
    """``drawn`` rows, dealt evenly over the tasks.

    Samples and splits are filters on the draws, so one persisted copy of the
    rows serves every fraction and both sides of a split.
    """
    rows = drawn(features, cols, seed, missing)
    # Dealt by the draws, so that no row's place depends on what other rows hold.
    return rows.repartition(int(features.sparkSession.conf.get("spark.sql.shuffle.partitions")), SAMPLE_DRAW, SPLIT_DRAW)


def kept(features: DataFrame, cols: Sequence[str], seed: int = DEFAULT_SEED, samples: Sequence[float] = (), most: int = M.LOTS) -> DataFrame:
    """Persisted rows for experiments: up to ``most`` rows as ``prepared``, of more the different ones with their number.

    Rows are only told apart by their draws as far as filters do: by the side of
    the split and by the bounds ``samples``. A draw becomes the bound below it.
    """
    def below(draw: str, bounds: Sequence[float]):
        found = F.lit(0.0)
        for bound in sorted(bounds):
            found = F.when(F.col(draw) >= bound, F.lit(float(bound))).otherwise(found)
        return found.alias(draw)

    rows = drawn(features, cols, seed)
    own = [c for c in rows.columns if c not in (SAMPLE_DRAW, SPLIT_DRAW)]
    rows = rows.select(*own, below(SAMPLE_DRAW, samples), below(SPLIT_DRAW, [TRAIN_SHARE]))
    rows = M.counted(rows, *rows.columns).persist(StorageLevel.MEMORY_AND_DISK)
    if M.row_total(rows) > most:
        return rows
    rows.unpersist()
    return prepared(features, cols, seed).persist(StorageLevel.MEMORY_AND_DISK)


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of ``prepared`` rows."""
    return rows.where(F.col(SPLIT_DRAW) < TRAIN_SHARE), rows.where(F.col(SPLIT_DRAW) >= TRAIN_SHARE)


def holdout(
    features: DataFrame,
    fit: Fit,
    cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    confusion: bool = False,
    score_col: str = "probability",
) -> Evaluation:
    """One 70/30 split of all rows, fit on 70%, evaluate on 30%.

    ``score_col='rawPrediction'`` ranks by the raw model output instead of the
    probability; for a single tree that is the leaf's class counts, which
    ranks large leaves above pure ones.
    """
    rows = kept(features, cols, seed)
    try:
        return evaluate(*split(rows), fit, cols, confusion=confusion, score_col=score_col)
    finally:
        rows.unpersist()


def fitted(features: DataFrame, fit: Fit, cols: Sequence[str], seed: int = DEFAULT_SEED, all_rows: bool = False) -> PipelineModel:
    """The model that ``holdout`` fits on its 70%, or one fitted on all rows, without scoring any."""
    rows = kept(features, cols, seed)
    try:
        return fit(rows if all_rows else split(rows)[0], cols)
    finally:
        rows.unpersist()


def holdout_table(ev: Evaluation, spark) -> DataFrame:
    """train_rows, test_rows and auc of one evaluation."""
    return spark.createDataFrame(
        [(ev.train_rows, ev.test_rows, ev.auc)], "train_rows bigint, test_rows bigint, auc double"
    )


def baseline_table(ev: Evaluation, spark) -> DataFrame:
    """auc and time_seconds of one evaluation."""
    return spark.createDataFrame([(ev.auc, ev.seconds)], "auc double, time_seconds double")


def learning_curve(
    features: DataFrame,
    fit: Fit,
    cols: Sequence[str],
    fractions: Sequence[float] = LEARNING_FRACTIONS,
    seed: int = DEFAULT_SEED,
    confusion: bool = False,
    score_col: str = "probability",
) -> DataFrame:
    """Per fraction: sample, then split the sample 70/30, fit, score, AUC and time.

    The test part therefore differs per fraction. With ``confusion`` each row
    also has tn, fp, fn and tp of its test part. Nothing stays cached.
    """
    rows = kept(features, cols, seed, samples=fractions)
    out = []
    try:
        for f in fractions:
            ev = evaluate(*split(rows.where(F.col(SAMPLE_DRAW) < f)), fit, cols, confusion=confusion, score_col=score_col)
            row = [float(f), ev.train_rows, ev.auc, ev.seconds]
            if confusion:
                row += [int(ev.cells[c]) for c in ("tn", "fp", "fn", "tp")]
            out.append(tuple(row))
    finally:
        rows.unpersist()
    schema = BOOSTED_CURVE_SCHEMA if confusion else CURVE_SCHEMA
    return features.sparkSession.createDataFrame(out, schema)


def tune_depth(
    features: DataFrame,
    cols: Sequence[str],
    depths: Sequence[int] = (3, 5, 7),
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    fit: Callable[..., PipelineModel] = M.fit_boosted,
) -> DataFrame:
    """max_depth, mean_auc, chosen and test_auc: cross-validation on the training rows.

    Folds follow from each row's own draw, so all depths see the same ones. The
    depth with the best mean AUC is fitted on all training rows and judged on
    the test rows, which play no part before; the smaller depth wins a tie.
    """
    bounds = [k / folds for k in range(1, folds)]
    rows = kept(features, cols, seed, samples=bounds)
    fold = sum(((F.col(SAMPLE_DRAW) >= b).cast("int") for b in bounds), F.lit(0))
    try:
        train, test = split(rows)

        def auc(inside: DataFrame, outside: DataFrame, depth: int) -> float | None:
            return roc_auc(M.score_counts(fit(inside, cols, max_depth=depth), outside), "score", weight_col="rows")

        # The fits do not depend on each other, and each alone leaves most of a cluster idle.
        runs = [(depth, k) for depth in sorted(depths) for k in range(folds)]
        with ThreadPool(PARALLEL_FITS) as pool:
            one = inheritable_thread_target(features.sparkSession)(lambda run: auc(train.where(fold != run[1]), train.where(fold == run[1]), run[0]))
            found = pool.map(one, runs)
        means = {}
        for depth in sorted(depths):
            aucs = [a for a, (d, _) in zip(found, runs) if d == depth]
            means[depth] = None if None in aucs else sum(aucs) / folds
        best = max(means, key=lambda d: (means[d] is not None, means[d] or 0.0, -d))
        table = [(d, m, d == best, auc(train, test, d) if d == best else None) for d, m in means.items()]
    finally:
        rows.unpersist()
    return features.sparkSession.createDataFrame(table, "max_depth int, mean_auc double, chosen boolean, test_auc double")


# The seven model variants compared on one split: name, fit, feature set.
MODEL_VARIANTS: tuple[tuple[str, Fit, Sequence[str]], ...] = (
    ("logistic_basic", M.fit_logistic, BASIC),
    ("logistic_daypart", M.fit_logistic, DAYPART),
    ("logistic_hour", lambda df, cols: M.fit_logistic(df, cols, scale=False), HOUR),
    ("tree_basic", M.fit_tree, BASIC),
    ("tree_daypart", M.fit_tree, DAYPART),
    ("tree_hour", M.fit_tree, HOUR),
    ("boosted_basic", M.fit_boosted, BASIC),
)


def model_comparison(features_daypart: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """model, test_rows and held-out AUC of all seven variants on one shared split.

    The rows are prepared and persisted once with every daypart feature; each
    model reads its own columns from them.
    """
    rows = kept(features_daypart, DAYPART, seed)
    try:
        results = []
        for name, fit, cols in MODEL_VARIANTS:
            # Counted by the hour alone, few different rows are left.
            own = M.counted(rows, "label", *cols, SPLIT_DRAW) if M.ROWS in rows.columns and cols == HOUR else rows
            ev = evaluate(*split(own), fit, cols)
            results.append((name, ev.test_rows, ev.auc))
    finally:
        rows.unpersist()
    return features_daypart.sparkSession.createDataFrame(
        results, "model string, test_rows bigint, auc double"
    )


def rate_sections(features_daypart: DataFrame) -> DataFrame:
    """Purchase rate and events by weekend, morning and evening flags, in long form.

    Events are counted once per combination of the flags; those few rows are
    then summed up for each flag.
    """
    flags = ("is_weekend", "is_morning", "is_evening")
    label = F.col("label").cast("double")
    cells = features_daypart.groupBy(*flags).agg(F.sum(label).alias("bought"), F.count(label).alias("labelled"), F.count(F.lit(1)).alias("n"))
    items = F.array(*(F.struct(F.lit(f"purchase_rate_by_{f}").alias("section"), F.lower(F.col(f).cast("string")).alias("item")) for f in flags))
    rows = cells.select(F.inline(items), "bought", "labelled", "n")
    return rows.groupBy("section", "item").agg((F.sum("bought") / F.nullif(F.sum("labelled"), F.lit(0))).alias("value"), F.sum("n").alias("events"))


def coefficient_report(features_daypart: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The daypart logistic job: coefficients of the 70% fit, then purchase rates by flag."""
    ev = holdout(features_daypart, M.fit_logistic, DAYPART, seed=seed)
    spark = features_daypart.sparkSession
    coefs = M.coefficients(ev.model, DAYPART, spark).select(
        F.lit("coefficient").alias("section"),
        F.col("feature").alias("item"),
        F.col("coefficient").alias("value"),
        F.lit(None).cast("bigint").alias("events"),
    )
    auc = spark.createDataFrame([("auc", "test", ev.auc, ev.test_rows)], "section string, item string, value double, events bigint")
    return auc.unionByName(coefs).unionByName(rate_sections(features_daypart))


def importance_report(features_daypart: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The daypart tree job: importances of the 70% fit, then purchase rates by flag."""
    ev = holdout(features_daypart, M.fit_tree, DAYPART, seed=seed)
    spark = features_daypart.sparkSession
    imps = M.importances(ev.model, DAYPART, spark).select(
        F.lit("importance").alias("section"),
        F.col("feature").alias("item"),
        F.col("importance").alias("value"),
        F.lit(None).cast("bigint").alias("events"),
    )
    auc = spark.createDataFrame([("auc", "test", ev.auc, ev.test_rows)], "section string, item string, value double, events bigint")
    return auc.unionByName(imps).unionByName(rate_sections(features_daypart))
