"""Whitening and the search for large inner products, against numpy on made-up vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import top_products
from cartflow.llm.singular import right_singular
from cartflow.llm.top_products import top_products as search
from cartflow.llm.whitening import whitened, whole_numbers


def square(kind):
    rng = np.random.default_rng(3)
    u, w = (np.linalg.qr(rng.normal(size=(24, 24)))[0] for _ in range(2))
    values = {"random": rng.uniform(1, 9, 24), "equal": np.full(24, 2.0), "clusters": np.repeat([5.0, 5 + 1e-12, 1.0], 8), "graded": 10.0 ** -np.arange(24), "flat": np.r_[np.ones(5), np.zeros(19)]}
    return u * values[kind] @ w


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "graded", "flat"])
def test_singular_vectors(kind):
    m = square(kind)
    values, vectors = right_singular(m, 5)
    assert np.abs(values - np.linalg.svd(m, compute_uv=False) ** 2).max() < 1e-13 * values[0]
    assert np.abs(m.T @ (m @ vectors) - vectors * values[:5]).max() < 1e-13 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-11


def vector_table(spark, vectors, extra=()):
    rows = [(i, v, "x", 0) for i, v in enumerate(vectors)] + [(1000 + i, v, "x", 0) for i, v in enumerate(extra)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, x string, least int")


def test_whole_numbers(spark):
    rows = [([0.5, -0.1],), (None,), ([1.0, None],), ([1.0, float("nan")],), ([float("inf"), 1.0],), ([],), ([1e300, 0.0],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<double>").select(whole_numbers("v", 10, 100)).collect()]
    assert got == [[105, 99], None, None, None, None, [], [1_000_000_100, 100]]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    x[:100] = x[0]  # a third of the rows are copies
    table = vector_table(spark, x.tolist(), [None, [1, 2], []])
    got = whitened(table, components=4).toPandas().sort_values(["vec_id", "component"])
    centred = x - x.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ v[:, :-5:-1] / np.sqrt(e[:-5:-1])
    values = got["whitened"].to_numpy().reshape(300, 4)
    assert np.abs(values * np.sign((values * want).sum(0)) - want).max() < 1e-10
    assert got["deviation"].tolist() == np.repeat(((300 * x - x.sum(0)) ** 2).sum(1), 4).tolist()
    assert np.allclose(got["explained"][:4], e[:-5:-1] / e.sum(), rtol=1e-12)
    assert set(got["n"]) == {300} and got["identity_error"].max() < 1e-12


def test_whitening_leaves_out_constant_directions(spark):
    flat = vector_table(spark, [[i, 7, 2 * i] for i in range(10)])
    assert {r["component"] for r in whitened(flat).collect()} == {1}
    for table in (vector_table(spark, [[1, 2]] * 5), flat.where("false"), vector_table(spark, [None, []])):
        assert whitened(table).count() == 0


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q].astype(object), v.astype(object))), i) for i, v in enumerate(vectors) if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("strip", [1 << 19, 200])
def test_search_matches_brute_force(spark, monkeypatch, strip):
    monkeypatch.setattr(top_products, "STRIP", strip)
    monkeypatch.setattr(top_products, "HEAD", 64)
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(200, 6)) * rng.exponential(20, size=(200, 1))).astype(int)
    x[60:130] = x[60]  # ties
    x[130] = 0
    table = vector_table(spark, x.tolist(), [None, [1, 2]])
    got = search(table.unionByName(table.limit(3)), "vec_id % 10 = 0", k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(x, range(0, 200, 10), 7)


def test_rotation_from_a_few_vectors_gives_the_same_products(spark, monkeypatch):
    seen = []
    turned = top_products.rotation
    monkeypatch.setattr(top_products, "SAMPLE", 40)
    monkeypatch.setattr(top_products, "rotation", lambda sample: seen.append(len(sample)) or turned(sample))
    x = np.random.default_rng(7).integers(-50, 50, (300, 5))
    got = search(vector_table(spark, x.tolist()), "vec_id % 30 = 0", k=4)
    assert sorted(map(tuple, got.collect())) == brute_force(x, range(0, 300, 30), 4)
    assert 0 < seen[0] <= 40


def test_search_of_few_large_or_no_vectors(spark):
    big = np.array([[10**9, 10**9], [10**9, 10**9 - 1], [-(10**9), 5], [1, 1]])
    table = vector_table(spark, big.tolist())
    assert sorted(map(tuple, search(table, "true", k=20).collect())) == brute_force(big, range(4), 20)
    assert search(table.where("false"), "true").count() == 0
    assert search(table, "vec_id is null").count() == 0
    assert search(vector_table(spark, [[], []]), "true").select(F.sum("score")).first()[0] == 0


def test_directions_of_equal_weight_need_no_copy_of_vectors_for_each_pair():
    x = np.random.default_rng(8).integers(-9, 10, (512, 64))
    cuts = [16, 32, 48, 64]
    side = top_products.Side(np.arange(512), x, np.eye(64), cuts)
    products = x @ x.T
    np.fill_diagonal(products, -(10**6))
    least = np.sort(products)[:, -30].astype(float)
    best = top_products.Best(least, 5)
    tracemalloc.start()
    top_products.visit(side, side, cuts, best)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best.score.reshape(512, 5).tolist() == np.sort(products)[:, :-6:-1].tolist()
    assert peak < 512 * 512 * 16 * 8  # sixteen dimensions of every pair would take as much


@pytest.mark.parametrize("k", [3, 40, 41])
def test_start_is_the_kth_best_of_the_longest_vectors(k):
    x = np.random.default_rng(9).integers(-9, 10, (40, 4))
    ids = np.r_[np.arange(39), 0]  # one id twice
    side = top_products.Side(ids, x, np.eye(4), [4])
    products = np.where(ids[:, None] == ids, -np.inf, x @ x.T)
    want = np.sort(products)[:, -k] if k <= 40 else np.full(40, -np.inf)
    got = top_products.least_best(side, side, k)
    assert (got <= want).all() and np.allclose(got, want, atol=1e-5)


@pytest.mark.parametrize("weights", [np.ones(16), 0.5 ** np.arange(16)], ids=["equal", "falling"])
def test_candidates_hold_every_pair_that_reaches_the_least(weights):
    x = np.floor(np.random.default_rng(10).normal(size=(400, 16)) * weights * 1000)
    side = top_products.Side(np.arange(400), x, np.eye(16), [4, 8, 12, 16])
    products = x @ x.T
    least = np.sort(products)[:, -3]
    found = set(zip(*top_products.candidates(side, side, [4, 8, 12, 16], least - 1e-3)))
    assert found >= set(zip(*np.nonzero(products >= least[:, None])))
    assert len(found) < 0.1 * products.size
