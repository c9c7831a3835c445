"""Model jobs over a data folder, one function per job: ``job(spark, data_dir)``.

Feature rows are derived from the raw export and carry its row key, so every
job that splits 70/30 with seed 13 gets the same training and test rows.
Null prices are modelled as 0.0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import models as M
from cartflow.operators.sampling import split_rows
from cartflow.operators.vectors import model_inputs
from cartflow.plans import experiments as X
from cartflow.plans.forecast import forecast_buyers
from cartflow.plans.inputs import KEY, feature_rows, merged_events
from cartflow.schemas import BASIC, DAYPART, HOUR
from cartflow.session import run_dir


def _basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir, dayparts=False)


def _daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir, dayparts=True)


def _fit_hour_logistic(df, cols):
    return M.fit_logistic(df, cols, scale=False)


def logistic_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled logistic regression on the five basic features: held-out AUC."""
    return X.holdout_table(X.holdout(_basic(spark, data_dir), M.fit_logistic, BASIC), spark)


def logistic_daypart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled logistic regression on the seven daypart features: held-out AUC."""
    return X.holdout_table(X.holdout(_daypart(spark, data_dir), M.fit_logistic, DAYPART), spark)


def logistic_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled logistic regression on hour of day alone: AUC and time."""
    return X.baseline_table(X.holdout(_basic(spark, data_dir), _fit_hour_logistic, HOUR), spark)


def tree_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-six tree on the five basic features: held-out AUC."""
    return X.holdout_table(X.holdout(_basic(spark, data_dir), M.fit_tree, BASIC), spark)


def tree_daypart_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-six tree on the seven daypart features: held-out AUC."""
    return X.holdout_table(X.holdout(_daypart(spark, data_dir), M.fit_tree, DAYPART), spark)


def tree_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-six tree on hour of day alone: AUC and time."""
    return X.baseline_table(X.holdout(_basic(spark, data_dir), M.fit_tree, HOUR), spark)


def boosted_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (30 trees, depth 5) on the basic features: held-out AUC."""
    return X.holdout_table(X.holdout(_basic(spark, data_dir), M.fit_boosted, BASIC), spark)


def boosted_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the boosted model on its held-out rows."""
    ev = X.holdout(_basic(spark, data_dir), M.fit_boosted, BASIC, confusion=True)
    c = ev.cells
    rows = [(0, c["tn"], c["fp"]), (1, c["fn"], c["tp"])]
    rows = [r for r in rows if r[1] + r[2] > 0]
    return spark.createDataFrame(rows, "label int, predicted_0 bigint, predicted_1 bigint")


def score_held_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the basic logistic model: probability and class.

    The model is fitted on the persisted training rows; the scored test rows
    are returned lazily, so the caller's action runs the scoring.
    """
    model = X.fitted(_basic(spark, data_dir), M.fit_logistic, BASIC)
    test = split_rows(model_inputs(_basic(spark, data_dir), BASIC, keep=[KEY, "user_id", "product_id"]), key=KEY)[1]
    scored = M.probability_column(M.score(model, test))
    return scored.select("user_id", "product_id", "label", "probability", "prediction")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the daypart logistic model in scaled units, by magnitude."""
    return M.coefficients(X.fitted(_daypart(spark, data_dir), M.fit_logistic, DAYPART), DAYPART, spark)


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importances of the daypart tree, largest first."""
    return M.importances(X.fitted(_daypart(spark, data_dir), M.fit_tree, DAYPART), DAYPART, spark)


def logistic_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of the basic logistic model."""
    return X.learning_curve(_basic(spark, data_dir), M.fit_logistic, BASIC)


def logistic_daypart_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of the daypart logistic model."""
    return X.learning_curve(_daypart(spark, data_dir), M.fit_logistic, DAYPART)


def tree_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of the basic tree."""
    return X.learning_curve(_basic(spark, data_dir), M.fit_tree, BASIC)


def tree_daypart_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of the daypart tree."""
    return X.learning_curve(_daypart(spark, data_dir), M.fit_tree, DAYPART)


def boosted_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of boosted trees with a confusion matrix per fraction."""
    return X.learning_curve(_basic(spark, data_dir), M.fit_boosted, BASIC, confusion=True)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven model variants on one shared split of the daypart rows."""
    return X.model_comparison(_daypart(spark, data_dir))


def logistic_coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daypart logistic job: AUC, coefficients and purchase rates by flag."""
    return X.coefficient_report(_daypart(spark, data_dir))


def tree_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daypart tree job: AUC, importances and purchase rates by flag."""
    return X.importance_report(_daypart(spark, data_dir))


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depth of the boosted trees, chosen by cross-validation, with its held-out AUC."""
    return X.tune_depth(_basic(spark, data_dir), BASIC)


def predict_next_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """December's users with the chance that they buy in January, from a model fitted on 70% of them.

    The same model scores January's users for February; that list and the
    held-out AUC are written beside each other in the run's folder.
    """
    return forecast_buyers(merged_events(spark, data_dir), run_dir(spark, "next-month-buyers"), dt.date(2024, 12, 1))
