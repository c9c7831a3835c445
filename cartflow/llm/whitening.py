"""Whitening embeddings: centred, turned to their principal components, scaled to unit variance.

Centred rows are reduced to one small triangular matrix by QR factorisations of
blocks, in tasks and then over the tasks' results. The singular values and
vectors of that matrix are the whitening directions; no covariance matrix is
ever multiplied out, so directions of little variance stay accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.singular import right_singular
from cartflow.llm.tables import finite, stored

#: Largest absolute component, so that sums over billions of rows stay whole numbers of 64 bits.
LARGEST = 1e9
#: Tasks that merge the triangular matrices of all others before the last one does.
MERGERS = 32
#: Variance, as a share of the largest, below which a direction counts as constant.
CONSTANT = 1e-24


def whole_numbers(vector: str, scale: int, offset: int = 0) -> Column:
    """Each component c as floor(scale * c) + offset, within plus and minus ``LARGEST``; null for unusable vectors."""
    steps = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * scale))) + offset)
    return F.when(finite(vector), steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(dimension, sum) over a task's rows."""
    total = sum(_matrix(b.column(0)).sum(0) for b in batches if b.num_rows)
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["at", "sum"])


def _triangle(rows: int, sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The R factor of a task's centred rows."""
    r = np.zeros((0, len(sums)))
    for batch in batches:
        if batch.num_rows:
            r = np.linalg.qr(np.concatenate([r, (rows * _matrix(batch.column(0)) - sums) / rows]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])


def _merged(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The R factor of several R factors."""
    r = np.zeros((0, width))
    for batch in batches:
        for part in batch.column(0).to_pylist():
            r = np.linalg.qr(np.concatenate([r, np.frombuffer(part).reshape(-1, width)]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])


def _turned(rows: int, sums: np.ndarray, directions: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whitened components of each row and its exact squared distance from the mean, times rows squared."""
    for batch in batches:
        if not batch.num_rows:
            continue
        away = rows * _matrix(batch.column(1)) - sums
        fits = (away.astype(float) ** 2).sum(1) < 2.0**62
        squared = pa.array((away * away).sum(1), mask=~fits)
        turned = away / rows @ directions
        yield pa.RecordBatch.from_arrays([batch.column(0), squared, pa.array(list(turned), pa.list_(pa.float64()))], names=["vec_id", "deviation", "turned"])


def whitened(vectors: DataFrame, id: str = "vec_id", vector: str = "vector", components: int = 8) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vector`` holds whole numbers (array<long>, see ``whole_numbers``); rows
    where it is null or empty are left out, as are those of another length than
    most vectors have (the greater length on a tie). Components are numbered
    from 1 by falling variance, ``components`` at most (a few dozen), without
    those along which all vectors are equal. ``n`` counts the vectors,
    ``deviation`` is the exact sum of (n * x - sum of x) squared over all
    dimensions (null beyond 64 bits), ``explained`` the component's share of the whole variance and
    ``identity_error`` the largest difference between the covariance of the
    result and the identity. Repeated rows count and come back as often as they occur.
    """
    rows = stored(vectors.select(F.col(id).alias("vec_id"), F.col(vector).alias("x")).where(F.size("x") > 0), "whitening-rows")
    kind = rows.schema["vec_id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    columns = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], columns)
    width, n = lengths
    rows = rows.where(F.size("x") == width)
    sums = np.array([r[0] for r in rows.select("x").mapInArrow(_sums, "at int, sum long").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").select("sum").collect()])
    triangles = rows.select("x").mapInArrow(partial(_triangle, n, sums), "r binary")
    for tasks in (MERGERS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(partial(_merged, width), "r binary")
    r = np.frombuffer(triangles.first()["r"]).reshape(-1, width)
    values, directions = right_singular(np.concatenate([r, np.zeros((width - len(r), width))]), components)
    used = int((values[:components] > CONSTANT * values[0]).sum())
    if not used:
        return rows.sparkSession.createDataFrame([], columns)
    turning = partial(_turned, n, sums, directions[:, :used] / np.sqrt(values[:used] / n))
    done = stored(rows.mapInArrow(turning, f"vec_id {kind}, deviation long, turned array<double>"), "whitening")

    w = [F.get("turned", F.lit(k)) for k in range(used)]
    products = [(i, j) for i in range(used) for j in range(i, used)]
    moments = done.agg(*(F.avg(x) for x in w), *(F.avg(w[i] * w[j]) for i, j in products)).first()
    error = max(abs(m - moments[i] * moments[j] - (i == j)) for (i, j), m in zip(products, moments[used:]))
    shares = F.array(*(F.lit(float(v)) for v in values[:used] / values.sum()))
    return done.select("vec_id", "deviation", F.posexplode("turned").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
