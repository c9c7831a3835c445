"""Reproducible Bernoulli samples and train/test splits.

With a row key, each row's draw is a hash of (salt, seed, key) mapped to
[0, 1): the same row gets the same draw however the data is partitioned, no
sort or shuffle is needed, samples at growing fractions nest, and DataFrame
filters express the whole thing. Sample and split use different salts, so a
sample's rows are split independently of how they were sampled.

Without a key, Spark's own seeded sampler is used; its result then depends
on the partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import columns as C

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
DEFAULT_SEED = 13
KEY_COLUMN = "row_key"
LEARNING_FRACTIONS = (0.25, 0.5, 0.75, 1.0)

_MANTISSA = (1 << 53) - 1


def uniform_draw(key: str | Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """A draw in [0, 1) that depends only on (salt, seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(salt), F.lit(seed), k)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def sample_rows(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, key: str | None = KEY_COLUMN
) -> DataFrame:
    """Bernoulli sample without replacement; each row kept with probability ``fraction``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must lie in (0, 1], not {fraction}")
    if key is None:
        return df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(uniform_draw(key, SAMPLE_SALT, seed) < fraction)


def split_column(key: str = KEY_COLUMN, train_weight: float = 0.7, seed: int = DEFAULT_SEED) -> Column:
    """'train' with probability ``train_weight``, else 'test', keyed on ``key``."""
    return F.when(uniform_draw(key, SPLIT_SALT, seed) < train_weight, F.lit("train")).otherwise(
        F.lit("test")
    )


def split_rows(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = DEFAULT_SEED,
    key: str | None = KEY_COLUMN,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test rows covering ``df``, not stratified."""
    w_train, w_test = weights
    share = w_train / (w_train + w_test)
    if key is None:
        train, test = df.randomSplit([w_train, w_test], seed=seed)
        return train, test
    u = uniform_draw(key, SPLIT_SALT, seed)
    return df.where(u < share), df.where(u >= share)


def split_sizes(
    df: DataFrame,
    fractions: Sequence[float] = LEARNING_FRACTIONS,
    seed: int = DEFAULT_SEED,
    key: str = KEY_COLUMN,
    train_weight: float = 0.7,
) -> DataFrame:
    """Train and test counts for each fraction, sampling first, in one scan."""
    us = uniform_draw(key, SAMPLE_SALT, seed)
    ut = uniform_draw(key, SPLIT_SALT, seed)
    cells = [
        F.struct(
            F.lit(float(f)).alias("data_fraction"),
            C.count_where((us < f) & (ut < train_weight)).alias("train_rows"),
            C.count_where((us < f) & (ut >= train_weight)).alias("test_rows"),
        )
        for f in fractions
    ]
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
