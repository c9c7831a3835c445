"""Exact search for the largest inner products.

Vectors are put in order of length, longest first, and cut into strips. A query
starts from its best products with the longest vectors of all; it then visits
only strips whose longest vector could still do better, and leaves a strip as
soon as the rest is too short. Within a strip products are summed along rotated
dimensions, the most telling first, and a candidate is dropped once the part
summed so far and the Cauchy-Schwarz bound of the remainder cannot reach the
query's best. A few queries tell after how many dimensions few candidates are left;
the whole block is summed that far, as one matrix product. Survivors get their exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import stored

#: Components of all vectors in one strip, which one task holds.
STRIP = 1 << 19
#: Components of the longest vectors of all, which every query meets first.
HEAD = 1 << 17
#: Vectors compared at once.
BLOCK = 512
#: Vectors that the rotation is fitted to. Any rotation gives the same result.
SAMPLE = 10_000
#: Shares of the dimensions after which partial sums are checked.
CHECKS = (0.25, 0.5, 0.75, 1)
#: One query in so many tells how far a block's products have to be summed.
PROBE = 32
#: Share of a block's pairs below which exact products cost less than longer sums.
FEW = 0.01
#: Relative rounding allowance of all bounds.
SLACK = 1e-9
EXACT = 2.0**53


def rotation(sample: np.ndarray) -> np.ndarray:
    """Right singular vectors of a sample, those of the largest singular values first."""
    triangle = np.linalg.qr(sample / max(1.0, np.abs(sample).max(initial=0)), mode="r")
    return np.linalg.svd(triangle)[2].T


class Side:
    """Vectors with their rotated coordinates and what is left of their length beyond each check."""

    def __init__(self, ids: np.ndarray, whole: np.ndarray, turn: np.ndarray, cuts: list[int]):
        self.ids, self.whole = ids, whole.astype(float)
        self.turned = self.whole @ turn
        self.rest = np.sqrt(np.stack([(self.turned[:, c:] ** 2).sum(1) for c in cuts], 1))
        self.length = np.sqrt((self.whole**2).sum(1))

    def part(self, rows) -> "Side":
        out = object.__new__(Side)
        for name in ("ids", "whole", "turned", "rest", "length"):
            setattr(out, name, getattr(self, name)[rows])
        return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products of whole numbers, held within 64 bits."""
    found = np.einsum("ij,ij->i", a, b)
    large = np.flatnonzero(np.einsum("ij,ij->i", np.abs(a), np.abs(b)) >= EXACT)
    out = np.where(np.abs(found) < EXACT, found, 0).astype(np.int64)
    for i in large:
        total = sum(int(x) * int(y) for x, y in zip(a[i], b[i]))
        out[i] = max(-(1 << 63), min((1 << 63) - 1, total))
    return out


class Best:
    """The ``k`` best candidates so far of each query, ties to the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        query, score, id = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, query))
        query, score, id = query[order], score[order], id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        keep = rank < self.k
        self.query, self.score, self.id = query[keep], score[keep], id[keep]


def candidates(queries: Side, block: Side, cuts: list[int], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector), by position, whose product may reach the query's ``least``."""

    def near(rows: slice, k: int) -> np.ndarray:
        sums = queries.turned[rows, : cuts[k]] @ block.turned[:, : cuts[k]].T
        return sums + np.outer(queries.rest[rows, k], block.rest[:, k]) >= least[rows, None]

    some = slice(None, None, PROBE)
    enough = (k for k in range(len(cuts) - 1) if near(some, k).mean() < FEW)
    return np.nonzero(near(slice(None), next(enough, len(cuts) - 1)))


def visit(queries: Side, strip: Side, cuts: list[int], best: Best) -> None:
    """Add what ``strip`` (longest first) holds to the queries' best."""
    for start in range(0, len(strip.ids), BLOCK):
        block = strip.part(slice(start, start + BLOCK))
        slack = SLACK * (1 + queries.length * block.length[0])
        open_ = np.flatnonzero(queries.length * block.length[0] + slack >= best.least)
        if not len(open_):
            return
        i, j = candidates(queries.part(open_), block, cuts, best.least[open_] - slack[open_])
        i = open_[i]
        other = queries.ids[i] != block.ids[j]
        i, j = i[other], j[other]
        score = exact_products(queries.whole[i], block.whole[j])
        good = score >= best.least[i]
        best.add(i[good], score[good], block.ids[j[good]])


def least_best(queries: Side, head: Side, k: int) -> np.ndarray:
    """A lower bound of each query's k-th best product, from the vectors in ``head``."""
    if len(head.ids) < k:
        return np.full(len(queries.ids), -np.inf)
    products = queries.whole @ head.whole.T
    products[queries.ids[:, None] == head.ids] = -np.inf
    kth = np.partition(products, -k, 1)[:, -k]
    return np.minimum(kth, 2.0**63) - SLACK * (1 + queries.length * head.length.max())


def _side(batch: pa.RecordBatch | pa.Table, turn: np.ndarray, cuts: list[int]) -> Side:
    components = pc.list_flatten(batch["x"]).to_numpy(zero_copy_only=False)
    return Side(batch["id"].to_numpy(), components.reshape(batch.num_rows, -1), turn, cuts)


def _started(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query with its k-th best product among the longest vectors, and the shortest vector that could beat it."""
    head, turn, cuts, k = shared.value
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(start, BLOCK)
            queries = _side(batch, turn, cuts)
            least = least_best(queries, head, k)
            reach = np.where(least > 0, least * (1 - 2 * SLACK) / np.maximum(queries.length, 1e-300), 0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], pa.array(least), pa.array(reach)], names=["id", "x", "least", "reach"])


def _searched(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best of each strip for each query. A strip's vectors arrive first, then its queries."""
    turn, cuts, k = shared.value
    number, held, strip = None, [], None
    for batch in batches:
        strips, is_query = batch["strip"].to_numpy(), batch["least"].is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((strips[1:] != strips[:-1]) | (is_query[1:] != is_query[:-1])) + 1
        for start, end in zip(np.r_[0, edges], np.r_[edges, len(strips)]):
            if start == end:
                continue
            if strips[start] != number:
                number, held, strip = strips[start], [], None
            run = batch.slice(start, end - start)
            if not is_query[start]:
                held.append(_side(run, turn, cuts))
                continue
            if strip is None:
                strip = object.__new__(Side)
                for name in ("ids", "whole", "turned", "rest", "length"):
                    setattr(strip, name, np.concatenate([getattr(h, name) for h in held]))
                strip, held = strip.part(np.argsort(-strip.length, kind="stable")), []
            for at in range(0, run.num_rows, BLOCK):
                part = run.slice(at, BLOCK)
                queries, best = _side(part, turn, cuts), Best(part["least"].to_numpy(), k)
                visit(queries, strip, cuts, best)
                yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best.query]), pa.array(best.id), pa.array(best.score)], names=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: str, k: int = 20, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products with all other rows.

    ``vector`` holds whole numbers (array<long>) and ``queries`` is a boolean
    SQL expression over the table's columns that picks the query rows. Ties go
    to the smaller id; a query with fewer than ``k`` other rows gets them all.
    Ids are whole numbers. Rows with a null id or vector take no part, nor do vectors of another length than most have
    (the greater length on a tie). Repeated rows count once; rows that share
    the query's id are never its result. Products beyond 64 bits are held at
    the largest or smallest number.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("x"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("x").isNotNull()).dropDuplicates(["id", "x"])
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")))
    rows = stored(rows.withColumn("length", length), "top-products")
    session, columns = rows.sparkSession, "query_id long, rank int, vec_id long, score long"
    sizes = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if sizes is None:
        return session.createDataFrame([], columns)
    width, n = sizes
    rows = rows.where(F.size("x") == width)
    if not width:
        rows, width = rows.withColumn("x", F.array(F.lit(0).cast("long"))), 1

    sample = rows.select("x").sample(min(1.0, SAMPLE / n), seed=1).limit(SAMPLE).toArrow()
    turn = rotation(np.stack(sample["x"].to_numpy()).astype(float))
    cuts = sorted({max(1, round(width * share)) for share in CHECKS})
    head = _side(rows.orderBy(F.desc("length"), "id").limit(max(k + 1, HEAD // width)).select("id", "x").toArrow(), turn, cuts)
    share = session.sparkContext.broadcast
    started = rows.where("asks").select("id", "x").mapInArrow(partial(_started, share((head, turn, cuts, k))), "id long, x array<long>, least double, reach double")
    started = stored(started, "top-products-queries")

    ordered = rows.repartitionByRange(-(-n * width // STRIP), F.desc("length"), "id").select("id", "x", "length", F.spark_partition_id().alias("strip"))
    ordered = stored(ordered, "top-products-strips")
    longest = ordered.groupBy("strip").agg(F.max("length").alias("longest")).orderBy("strip").collect()  # one row for each strip
    bounds = F.array(*(F.struct(F.lit(r["strip"]).alias("strip"), F.lit(r["longest"]).alias("longest")) for r in longest))
    visits = started.select("id", "x", "least", F.explode(F.transform(F.filter(bounds, lambda b: b["longest"] >= F.col("reach")), lambda b: b["strip"])).alias("strip"))
    both = ordered.select("strip", "id", "x", F.lit(None).cast("double").alias("least")).unionByName(visits)
    both = both.repartition(len(longest), "strip").sortWithinPartitions("strip", F.col("least").isNotNull())
    found = both.mapInArrow(partial(_searched, share((turn, cuts, k))), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
