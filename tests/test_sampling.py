"""Keyed samples and splits: disjoint, complete, nested and independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartflow.operators.sampling import sample_rows, split_column, split_rows, split_sizes
from cartflow.plans.inputs import KEY, feature_rows

from conftest import data_dir


def _rows(spark):
    return feature_rows(spark, data_dir("sf0.01"))


def test_split_is_disjoint_and_complete(spark):
    rows = _rows(spark)
    n = rows.count()
    train, test = split_rows(rows, key=KEY)
    nt, ns = train.count(), test.count()
    assert nt + ns == n
    assert train.join(test, KEY, "inner").count() == 0
    assert abs(nt - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_split_ignores_partitioning(spark):
    rows = _rows(spark)
    a = rows.repartition(3).select(KEY, split_column(KEY).alias("s"))
    b = rows.repartition(7, "user_id").select(KEY, split_column(KEY).alias("s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_rows_are_drawn_independently(spark):
    rows = _rows(spark)
    cols = [c for c in rows.columns if c != KEY]
    dup = rows.groupBy(*cols).agg(F.collect_set(split_column(KEY)).alias("sides"), F.count("*").alias("n"))
    mixed = dup.where((F.col("n") > 1) & (F.size("sides") == 2)).count()
    assert mixed > 0


def test_samples_nest_and_full_fraction_keeps_all(spark):
    rows = _rows(spark)
    n = rows.count()
    quarter = sample_rows(rows, 0.25, key=KEY)
    half = sample_rows(rows, 0.5, key=KEY)
    assert quarter.join(half, KEY, "left_anti").count() == 0
    assert sample_rows(rows, 1.0, key=KEY).count() == n
    q = quarter.count()
    assert abs(q - 0.25 * n) <= 4 * math.sqrt(n * 0.25 * 0.75) + 1
    assert quarter.exceptAll(rows).count() == 0


def test_split_sizes_match_sample_then_split(spark):
    rows = _rows(spark)
    sizes = {r["data_fraction"]: (r["train_rows"], r["test_rows"]) for r in split_sizes(rows, key=KEY).collect()}
    for f in (0.25, 0.5, 0.75, 1.0):
        train, test = split_rows(sample_rows(rows, f, key=KEY), key=KEY)
        assert sizes[f] == (train.count(), test.count())
    assert sum(sizes[1.0]) == rows.count()
