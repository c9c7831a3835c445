"""Purchase classifiers: logistic regression, a decision tree and boosted trees.

Each fit is an MLlib ``Pipeline`` (assembler, optional min-max scaler,
estimator) over rows prepared by ``model_inputs``. Solvers and tree learners
are MLlib's; only the wiring and the read-out of parameters live here. A
fitted model is held in memory and returned to the caller.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import Bucketizer, MinMaxScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.metrics import positive_score
from cartflow.operators.vectors import assembler

DEFAULT_SEED = 13

#: Lots that the training rows of boosted trees are dealt into, and the tasks that hold them.
LOTS, LOT_TASKS = 1 << 17, 4

#: In tables of counted rows, how many equal rows each one stands for.
ROWS = "rows"


def row_total(df: DataFrame) -> int:
    """Number of rows of ``df``, where a counted row counts as often as it says."""
    return df.agg(F.coalesce(F.sum(ROWS), F.lit(0))).first()[0] if ROWS in df.columns else df.count()


def counted(df: DataFrame, *cols: str) -> DataFrame:
    """The different rows of ``cols`` with the number of each as ``rows``."""
    return df.groupBy(*cols).agg((F.sum(ROWS) if ROWS in df.columns else F.count(F.lit(1))).alias(ROWS))


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns {missing} are not in the table {df.columns}")


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    max_iter: int = 20,
    scale: bool = True,
    label_col: str = "label",
) -> PipelineModel:
    """Binary logistic regression with intercept and no regularisation, on single or counted rows.

    With ``scale`` the features are min-max scaled on the training rows first;
    without it each feature is one unscaled linear term.
    """
    _check_columns(train, features)
    stages = [assembler(features, "features_raw")]
    if scale:
        stages.append(MinMaxScaler(inputCol="features_raw", outputCol="features"))
    lr = LogisticRegression(
        featuresCol="features" if scale else "features_raw",
        labelCol=label_col,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        threshold=0.5,
        family="binomial",
    )
    if ROWS in train.columns:
        lr.setWeightCol(ROWS)
    return Pipeline(stages=stages + [lr]).fit(train)


def fit_tree(
    train: DataFrame,
    features: Sequence[str],
    max_depth: int = 6,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
) -> PipelineModel:
    """One classification tree, Gini impurity, all features continuous and unscaled.

    Trees only see in which bin a value lies, so of counted rows those with equal
    bins and label are added up before the tree learns from them.
    """
    _check_columns(train, features)
    tree = DecisionTreeClassifier(
        featuresCol="features_raw",
        labelCol=label_col,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    )
    if ROWS not in train.columns:
        return Pipeline(stages=[assembler(features, "features_raw"), tree]).fit(train)
    bins = value_bins(train, features, max_bins)
    pack = assembler(bins.getOutputCols(), "features_raw")
    rows = counted(bins.transform(train), label_col, *bins.getOutputCols()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([bins, pack, tree.setWeightCol(ROWS).fit(pack.transform(rows))])
    finally:
        rows.unpersist()


def value_bins(train: DataFrame, cols: Sequence[str], max_bins: int) -> Bucketizer:
    """Cuts each of ``cols`` into at most ``max_bins`` bins of similar size, named ``<column>_bin``.

    A column with no more different values than that gets a bin for each.
    """
    shares = [i / max_bins for i in range(1, max_bins)]
    sizes = train.agg(*(F.approx_count_distinct(c).alias(c) for c in cols)).first()
    few = [c for c in cols if sizes[c] <= 2 * max_bins]
    values = train.agg(F.lit(0), *(F.array_sort(F.collect_set(c)).alias(c) for c in few)).first()
    few = [c for c in few if len(values[c]) <= max_bins]
    many = [c for c in cols if c not in few]
    if many:
        single = train.select(*many, F.explode(F.array_repeat(F.lit(True), F.col(ROWS).cast("int")))) if ROWS in train.columns else train
        quantiles = single.agg(*(F.percentile_approx(c, shares, 1_000).alias(c) for c in many)).first()
    splits = []
    for c in cols:
        cuts = [(a + b) / 2 for a, b in zip(values[c], values[c][1:])] if c in few else quantiles[c] or []
        splits.append([-math.inf, *sorted({float(x) for x in cuts if math.isfinite(x)} or {0.0}), math.inf])
    return Bucketizer(splitsArray=splits, inputCols=list(cols), outputCols=[f"{c}_bin" for c in cols])


def lots(binned: DataFrame, cols: Sequence[str], label_col: str, most: int = LOTS) -> DataFrame:
    """Rows that agree in ``cols`` and label, dealt into lots whose ``weight`` is their number of rows.

    Up to ``most`` rows, every row is a lot of its own. Beyond that a lot stands for
    equally many rows in all, so there are never more than ``most`` lots and one
    for each combination of values.
    """
    cells = counted(binned, label_col, *cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = max(1.0, (cells.agg(F.sum("rows")).first()[0] or 0) / most)
        parts = F.ceil(F.col("rows") / size).cast("int")
        dealt = cells.select(label_col, *cols, (F.col("rows") / parts).alias("weight"), F.explode(F.sequence(F.lit(1), parts)).alias("lot"))
        dealt = dealt.repartition(LOT_TASKS, label_col, *cols, "lot").sortWithinPartitions(label_col, *cols, "lot").persist(StorageLevel.MEMORY_AND_DISK)
        dealt.count()
        return dealt
    finally:
        cells.unpersist()


def fit_boosted(
    train: DataFrame,
    features: Sequence[str],
    max_iter: int = 30,
    max_depth: int = 5,
    step_size: float = 0.1,
    subsample: float = 0.8,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
    most: int = LOTS,
) -> PipelineModel:
    """Gradient-boosted classification trees with logistic loss, all features at every node.

    Up to ``most`` rows, the trees learn from the rows themselves. Trees only see
    in which bin a value lies, so of more rows those with equal bins and label are
    counted first and the trees learn from weighted lots of them. Each tree
    draws its share ``subsample`` of the lots. The time that the trees take thus
    does not grow with the number of rows.
    """
    _check_columns(train, features)
    gbt = GBTClassifier(
        featuresCol="features_raw",
        labelCol=label_col,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        subsamplingRate=subsample,
        maxBins=max_bins,
        lossType="logistic",
        featureSubsetStrategy="all",
        seed=seed,
    )
    if ROWS not in train.columns and train.count() <= most:
        return Pipeline(stages=[assembler(features, "features_raw"), gbt]).fit(train)
    bins = value_bins(train, features, max_bins)
    binned = bins.getOutputCols()
    pack = assembler(binned, "features_raw")
    rows = lots(bins.transform(train), binned, label_col, most)
    try:
        return PipelineModel([bins, pack, gbt.setWeightCol("weight").fit(pack.transform(rows))])
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append rawPrediction, probability and prediction to ``df``."""
    return model.transform(df)


def score_counts(model: PipelineModel, df: DataFrame, score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """(label, score, prediction, rows): how many rows of ``df`` have each label and score of the positive class.

    Rows that fall into the same bins of a model get the same score, so they are
    counted before they are scored.
    """
    stages = model.stages
    if isinstance(stages[0], Bucketizer):
        df, stages = counted(stages[0].transform(df), label_col, *stages[0].getOutputCols()), stages[1:]
    scored = PipelineModel(stages).transform(df)
    rows = F.sum(ROWS) if ROWS in df.columns else F.count(F.lit(1))
    return scored.groupBy(F.col(label_col).alias("label"), positive_score(scored, score_col).alias("score"), "prediction").agg(rows.alias(ROWS))


def probability_column(scored: DataFrame) -> DataFrame:
    """``probability`` as the purchase probability, a double instead of a vector."""
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def _final_stage(model: PipelineModel):
    return model.stages[-1]


def _small_table(spark: SparkSession, rows: list[tuple], ddl: str, measure: str) -> DataFrame:
    df = spark.createDataFrame(rows, ddl)
    return df.orderBy(F.abs(F.col(measure)).desc(), F.col("feature").asc())


def coefficients(model: PipelineModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """feature and coefficient, by descending magnitude; the intercept is left out.

    Units are those the model was fitted in: min-max-scaled when it scales.
    """
    lr = _final_stage(model)
    if not isinstance(lr, LogisticRegressionModel):
        raise TypeError("coefficients need a fitted logistic regression pipeline")
    values = [float(v) for v in lr.coefficients.toArray().tolist()]
    return _small_table(spark, list(zip(features, values)), "feature string, coefficient double", "coefficient")


def importances(model: PipelineModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """feature and normalised impurity-gain importance, largest first; all 0 for one leaf."""
    tree = _final_stage(model)
    if not isinstance(tree, (DecisionTreeClassificationModel, GBTClassificationModel)):
        raise TypeError("importances need a fitted tree pipeline")
    vec = tree.featureImportances.toArray().tolist()
    values = [float(vec[i]) if i < len(vec) else 0.0 for i in range(len(features))]
    return _small_table(spark, list(zip(features, values)), "feature string, importance double", "importance")
