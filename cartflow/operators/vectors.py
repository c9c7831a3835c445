"""Preparing model inputs: missing values, feature vectors and min-max scaling.

A null price survives into the feature tables, but the vector assembler
rejects nulls. ``model_inputs`` decides what a null becomes before any
vector is built: 0.0 (the default, consistent with ``log_price``), a dropped
row, or an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_FEATURES = ("is_weekend_int", "day_of_week", "hour_of_day", "is_morning", "is_evening")


def model_inputs(
    features: DataFrame,
    cols: Sequence[str],
    missing: str = "zero",
    keep: Sequence[str] = (),
    label_col: str = "label",
) -> DataFrame:
    """Label, the feature columns typed for modelling, and ``keep`` columns.

    Calendar features become ints and price features doubles. ``missing`` is
    'zero', 'drop' or 'error' for null feature values.
    """
    typed = []
    for c in cols:
        kind = "int" if c in INT_FEATURES else "double"
        x = F.col(c).cast(kind)
        if missing == "zero":
            x = F.coalesce(x, F.lit(0).cast(kind))
        typed.append(x.alias(c))
    out = features.select(F.col(label_col).cast("int").alias(label_col), *typed, *keep)
    if missing == "drop":
        out = out.dropna(subset=list(cols))
    elif missing not in ("zero", "error"):
        raise ValueError(f"missing must be 'zero', 'drop' or 'error', not {missing!r}")
    return out


def assembler(cols: Sequence[str], output: str = "features_raw") -> VectorAssembler:
    """Packs ``cols`` into one vector, in order; nulls raise."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def feature_ranges(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, position, min_value and max_value of each column, from one aggregate."""
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i).alias("position"),
            F.min(F.col(c).cast("double")).alias("min_value"),
            F.max(F.col(c).cast("double")).alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return features.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def scale_features(
    train: DataFrame, df: DataFrame, cols: Sequence[str], as_array: bool = False
) -> DataFrame:
    """Append ``features``: ``cols`` packed and min-max scaled with bounds from ``train``.

    A feature constant on ``train`` scales to 0.5; values outside the training
    bounds are not clipped. With ``as_array`` the vector becomes array<double>.
    """
    asm = assembler(cols)
    scaler = MinMaxScaler(inputCol="features_raw", outputCol="features")
    model = scaler.fit(asm.transform(train))
    out = model.transform(asm.transform(df)).drop("features_raw")
    if as_array:
        out = out.withColumn("features", vector_to_array(F.col("features")))
    return out
