"""Results over whole corpus tables, row by row, against plain brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cartflow.llm import queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus in which all benchmark items open with one phrase."""
    opening = "choose the best of the four answers given below now"
    items = [(f"i{k}", f"{opening} question {k} about thing {k * 7} and its use {k * k} there") for k in range(40)] + [("short", "Tiny item"), ("none", None), ("blank", " - ")]
    texts = [f"some talk {i} of {i % 7} things and more words {i * 3} here" for i in range(60)]
    texts += [f"before {opening} after", f"{items[3][1].upper()}!", f"x {items[5][1]} {items[6][1]}", "a tiny  ITEM", "tiny", None, "", "é " * 5000, texts[0]]
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Extra columns carry names that the operators use themselves.
    spark.createDataFrame([*docs, docs[61]], "doc_id long, text string, windows string, at int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, hash int").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_contamination(spark, folder):
    windows: dict[tuple, set] = {}
    for item in rows_of(spark, folder, "benchmark"):
        words = WORDS.findall(lower(item["text"]))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item["item_id"])
    want = []
    for doc in rows_of(spark, folder, "documents"):
        words, hit, items = WORDS.findall(lower(doc["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        want.append((doc["doc_id"], len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    got = [tuple(r)[:6] for r in queries.benchmark_contamination(spark, folder).collect()]
    assert sorted(got) == sorted(want) and max(w[3] for w in want) == 40


def test_language_model_base_scores(spark, folder):
    tokens = {}
    docs = rows_of(spark, folder, "documents")
    for doc in docs:
        tokens[doc["doc_id"]] = [*BLANK.findall(lower(doc["text"])), "\n"]
    held_out = lambda i: crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for doc in docs if not held_out(doc["doc_id"]) for t in tokens[doc["doc_id"]])
    total = sum(counts.values())
    for row in queries.language_model_scores(spark, folder).collect():
        mine = tokens[row["doc_id"]]
        base = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in mine)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out(row["doc_id"]), len(mine), sum(t in counts for t in mine), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9) and row["score"] <= 0
