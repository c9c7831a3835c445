"""Benchmark decontamination with a broadcast hash set of test n-grams.

All work is done by DataFrame expressions: texts become arrays of normalised
words, every window of a document is hashed and probed against the benchmark's
windows inside one generated loop, and hits are verified by a digest of their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartflow.llm.tables import stored

#: What separates normalised words: ASCII other than lower-case letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most benchmark windows in one broadcast (about 100 bytes each). A larger
#: benchmark is probed in several passes, each with its share of the windows.
WINDOWS_PER_BROADCAST = 500_000


def normalised_words(text: str | Column) -> Column:
    """Array of a text's words, A-Z lower-cased; empty for null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), BETWEEN), "")


def _hash(words: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words from position ``at`` (from 0)."""
    return F.xxhash64(*(F.get(F.col(words), at + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame, id: str = "item_id", text: str = "text", n: int = 10) -> DataFrame:
    """(item, window, hash, length) of every window of every item; ``window`` is the SHA-256 of its words.

    An item with fewer than ``n`` words is one window; one without words has none.
    """
    words = benchmark.select(F.col(id).cast("string").alias("item"), normalised_words(text).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(n))
    grams = words.select("item", length.alias("length"), F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("gram"))
    hashed = F.lit(None).cast("long")
    for k in range(1, n + 1):
        hashed = F.when(F.col("length") == k, _hash("gram", F.lit(0), k)).otherwise(hashed)
    return grams.select("item", _digest(F.col("gram")).alias("window"), hashed.alias("hash"), "length")


def _digest(gram: Column) -> Column:
    """What identifies a window: 32 bytes, however long its words are."""
    return F.unhex(F.sha2(F.array_join(gram, " "), 256))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", n: int = 10
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, items and spans.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the items concerned (as strings, sorted) and ``spans`` the
    separate runs of hit words as (start, end), end exclusive. Null and empty
    texts have no words; repeated rows keep a row each. Documents only carry
    the windows they hold: the items of each distinct set of windows are looked
    up once, so a phrase that all items share costs no more than others.
    """
    held = docs.select(F.col(id).alias("doc_id"), F.monotonically_increasing_id().alias("at"), normalised_words(text).alias("words"))
    windows = benchmark_windows(benchmark, item_id, item_text, n)
    found = stored(_hits(held, windows, ["doc_id"]), "decontamination-hits")
    sets = found.where(F.size("windows") > 0).select("windows").distinct()
    concerned = sets.select("windows", F.explode("windows").alias("window")).join(windows.select("window", "item").distinct(), "window")
    items = concerned.groupBy("windows").agg(F.array_sort(F.collect_set("item")).alias("items")).select(F.col("windows").alias("set"), "items", F.xxhash64("windows").alias("key"))
    # Clean documents have keys of their own, so that they do not meet in one task.
    found = found.withColumn("own", F.when(F.size("windows") > 0, F.xxhash64("windows")).otherwise(F.col("at")))
    named = found.join(items, (F.col("own") == F.col("key")) & (F.col("windows") == F.col("set")), "left")
    return named.select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def _probed(held: DataFrame, windows: DataFrame, keep: list[str]) -> DataFrame:
    """Every word of ``held`` (``keep``, words) against the windows that may start there.

    Texts are passed once per broadcast. The column hit tells whether the
    window does start there; a text without words has one row.
    """
    windows = windows.select("window", "hash", "length").distinct()
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # n rows at most
    blocks = max(1, -(-sum(sizes.values()) // WINDOWS_PER_BROADCAST))
    passes = []
    for block in range(blocks):
        # One row for each word; a text without words keeps one row.
        rows = held.select(*keep, "words", F.posexplode_outer("words").alias("start", "word")).drop("word")
        probes = [F.when(F.col("start") + k <= F.size("words"), _hash("words", F.col("start"), k)) for k in sorted(sizes)] or [F.lit(None).cast("long")]
        lengths = sorted(sizes) or [0]
        if len(probes) == 1:
            rows = rows.withColumn("probe", probes[0]).withColumn("size", F.lit(lengths[0]))
        else:
            pairs = F.array(*(F.struct(p.alias("probe"), F.lit(k).alias("size")) for p, k in zip(probes, lengths)))
            rows = rows.withColumn("pair", F.explode(pairs)).select(*keep, "words", "start", "pair.*")
        part = windows.where(F.pmod("hash", F.lit(blocks)) == block)
        found = rows.join(F.broadcast(part), (F.col("probe") == F.col("hash")) & (F.col("size") == F.col("length")), "left")
        hit = F.when(F.col("window").isNotNull(), _digest(F.slice("words", F.col("start") + 1, F.greatest("size", F.lit(1)))) == F.col("window"))
        passes.append(found.select(*keep, "start", "size", F.size("words").alias("n_words"), "window", F.coalesce(hit, F.lit(False)).alias("hit")))
    return reduce(DataFrame.unionByName, passes)


def _hits(held: DataFrame, windows: DataFrame, keep: list[str]) -> DataFrame:
    """Hit words, windows and spans per row of ``held`` (``keep``, at, words)."""
    first = F.coalesce(F.col("start") == 0, F.lit(True))
    span = F.when(F.col("hit"), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    rows = _probed(held, windows, [*keep, "at"]).where(F.col("hit") | first).select(*keep, "at", "n_words", span.alias("span"), F.when(F.col("hit"), F.col("window")).alias("window"))
    # Windows of one text, in order: a span adds what lies beyond the furthest end before it.
    order = Window.partitionBy("at").orderBy("span.start", "span.end").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("span.end").over(order), F.lit(0))
    new = F.greatest(F.lit(0), F.col("span.end") - F.greatest("span.start", "before"))
    rows = rows.withColumn("before", before).withColumn("new", new)
    starts = F.when(F.col("span").isNotNull() & ((F.col("span.start") > F.col("before")) | (F.col("before") == 0)), F.col("span.start"))
    grouped = rows.withColumn("opens", starts).groupBy("at").agg(
        *(F.first(c).alias(c) for c in keep),
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("window")).alias("windows"),
        F.array_sort(F.collect_set("opens")).alias("opens"),
        F.array_sort(F.collect_set(F.when(F.col("opens").isNotNull() & (F.col("before") > 0), F.col("before")))).alias("closes"),
        F.max("span.end").alias("last"),
    )
    ends = F.when(F.col("last").isNull(), F.array().cast("array<int>")).otherwise(F.concat("closes", F.array("last")))
    return grouped.withColumn("spans", F.arrays_zip(F.col("opens").alias("start"), ends.alias("end"))).drop("opens", "closes", "last")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; all columns stay.

    Only digests of contaminated texts are gathered. They are written first, so
    that Spark knows their size and shuffles the documents only if they are many.
    """
    held = docs.select(F.md5(text).alias("digest"), normalised_words(text).alias("words"))
    found = _probed(held, benchmark_windows(benchmark, **options), ["digest"]).where("hit").select("digest").distinct()
    found = stored(found, "decontamination")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found, F.md5(F.col("row")[text]) == F.col("digest"), "left_anti").select("row.*")
