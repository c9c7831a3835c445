"""Quality metrics of scored rows.

The area under the ROC curve is computed exactly by default: MLlib's
evaluator with binning off sorts the distinct scores across the cluster and
sums the trapezoids, which counts tied scores as one half. It passes over its
input several times, so rows are counted by score and label first. Nothing is
collected but the final number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import columns as C


def positive_score(df: DataFrame, score_col: str) -> Column:
    """The score of the positive class: element 1 of a vector, or the column itself."""
    if isinstance(df.schema[score_col].dataType, VectorUDT):
        return vector_to_array(F.col(score_col))[1]
    return F.col(score_col).cast("double")


def roc_auc(
    scored: DataFrame,
    score_col: str = "probability",
    label_col: str = "label",
    num_bins: int = 0,
    weight_col: str | None = None,
) -> float | None:
    """Area under the ROC curve of ``score_col`` against ``label_col``.

    With ``weight_col`` each row counts as many times as that column says.

    ``num_bins=0`` is exact; a positive value down-samples the curve as the
    evaluator's default of 1000 does. None when either class is empty.
    """
    rows = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    pairs = scored.groupBy(positive_score(scored, score_col).alias("score"), F.col(label_col).cast("double").alias("label"))
    pairs = pairs.agg(rows.cast("double").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = pairs.agg(
            C.count_where(F.col("label") == 1).alias("pos"),
            C.count_where(F.col("label") == 0).alias("neg"),
        ).first()
        if not classes["pos"] or not classes["neg"]:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", weightCol="rows", metricName="areaUnderROC", numBins=num_bins
        )
        return float(evaluator.evaluate(pairs))
    finally:
        pairs.unpersist()


def exact_auc(scored: DataFrame, score_col: str, label_col: str = "label") -> DataFrame:
    """One-row ``auc`` of a numeric score, exact, ties counted one half; null on one class."""
    return scored.sparkSession.createDataFrame([(roc_auc(scored, score_col, label_col, num_bins=0),)], "auc double")
