"""Fill-in-the-middle samples against a plain version, and back to the texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cartflow.llm.fill_in_middle import fill_in_middle, restored_text

# Made-up texts; the other columns share names with the function's own.
TEXTS = [None, "", "a", "plain words here", "two\r\nlines\n", "é😀 ä😀😀", "$1 \\ (a.b)*", "holds <S> itself", "ends in <", "<P", "x" * 300_000 + "😀"]


def expected(id, text, seed=1):
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (id, n, "plain", None, None, text)
    if h[3] % 100 < 20:
        return (id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
    return (id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")


def test_samples_match_a_plain_version_and_turn_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 1, "form", "n") for i in range(8 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, a long, form string, n string")
    made = fill_in_middle(docs)
    got = {r[0]: tuple(r) for r in made.collect()}
    assert made.count() == len(rows) + 1
    assert got == {r[0]: expected(r[0], r[1]) for r in rows}
    assert {r[2] for r in got.values()} == {"plain", "psm", "spm"}
    back = {r[0]: r[1] for r in made.select("doc_id", restored_text("output", "form")).collect()}
    assert back == {r[0]: r[1] or "" for r in rows}


def test_forms_follow_the_given_shares(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    forms = {r["form"]: r["count"] for r in fill_in_middle(docs, seed=5, plain_percent=30, suffix_first_percent=50).groupBy("form").count().collect()}
    assert 500 < forms["plain"] < 700 and abs(forms["psm"] - forms["spm"]) < 200
    assert fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle(docs.select(F.lit(None).cast("long").alias("doc_id"), "text").limit(2)).distinct().count() == 1
