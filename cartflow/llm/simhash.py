"""Near-duplicate detection on 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits differ in at most three of
their eight bytes. The inverted index therefore posts every distinct
fingerprint under fourteen sets of four byte positions, chosen so that any
three positions leave one set untouched: each close pair meets under at least
one posting. Fingerprints that meet are tallied by shared positional bytes,
pairs with fewer than the guaranteed five are dropped, the rest are verified
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.components import components, star_edges
from cartflow.llm.tables import TEXT_ROWS, parts, stored, utf8

MAX_BITS = 3
#: Four byte positions whose numbers cancel under exclusive-or; any three
#: positions lie in exactly one such set, and its complement is another.
POSTINGS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Groups up to this size are compared directly, larger ones are split first.
DIRECT = 512

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of lower-cased word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(_hash, grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def mark(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, shingle) for part in parts(texts) for t in part.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, mark(utf8(text)))


def _verified(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    diff = a ^ b
    shared = (diff.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    good = shared >= 8 - max_bits
    good[good] = np.bitwise_count(diff[good]) <= max_bits
    return good


def links_within(marks: np.ndarray, max_bits: int = MAX_BITS, free: tuple[int, ...] = tuple(range(64))) -> list:
    """Star edges that join all close pairs of distinct ``marks``.

    ``free`` lists the bit positions in which the marks may differ. A large
    group is split by the value of each quarter of those bits: close marks
    agree in at least one quarter, so no pair is lost.
    """
    if len(marks) < 2:
        return []
    if len(marks) <= DIRECT or len(free) <= 8:
        i, j = np.triu_indices(len(marks), 1)
        good = _verified(marks[i], marks[j], max_bits)
        return [star_edges(marks[i[good]], marks[j[good]])] if good.any() else []
    out = []
    for piece in np.array_split(np.array(free), 4):
        value = marks & np.bitwise_or.reduce(np.uint64(1) << piece.astype(np.uint64))
        order = np.argsort(value, kind="stable")
        cuts = np.flatnonzero(np.diff(value[order])) + 1
        rest = tuple(x for x in free if x not in set(piece.tolist()))
        for group in np.split(marks[order], cuts):
            out += links_within(group, max_bits, rest)
    return out


def _posted_links(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each posting; rows arrive sorted by posting."""
    held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def linked(keys: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
        size, found = ends - starts, []
        for n in range(1, 8):  # small groups: compare rows n apart, all groups at once
            i = np.flatnonzero(keys[:-n] == keys[n:]) if len(keys) > n else np.zeros(0, int)
            i = i[np.repeat(size, size)[i] <= 8]
            good = _verified(marks[i], marks[i + n], max_bits)
            found.append((marks[i[good]], marks[i[good] + n]))
        for k in np.flatnonzero(size > 8):
            found += links_within(marks[starts[k] : ends[k]], max_bits)
        a, b = (np.concatenate(x) for x in zip(*found))
        if len(a):
            a, b = star_edges(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([held_key, batch.column(0).to_numpy()])
        marks = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        last = np.searchsorted(keys, keys[-1])  # the last group may go on in the next batch
        held_key, held = keys[last:], marks[last:]
        if last:
            yield from linked(keys[:last], marks[:last])
    if len(held):
        yield from linked(held_key, held)


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that join all fingerprints within ``max_bits`` differing bits.

    ``marks`` has one long column. Equal fingerprints count as one node, and a
    dense group leaves as a star, never as all of its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    (name,) = marks.columns
    mark = F.col(name)
    keys = []
    for k, places in enumerate(POSTINGS):
        key = F.lit(k).cast("long")
        for p in places:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftright(mark, 8 * p).bitwiseAND(F.lit(255)))
        keys.append(key)
    posted = marks.where(mark.isNotNull()).distinct().select(F.explode(F.array(*keys)).alias("key"), mark.alias("mark"))
    return posted.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_posted_links, max_bits), "a long, b long")


def simhash_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: id, fingerprint (long) and the smallest id it reaches by links.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits. Null and empty texts share the fingerprint 0. Repeated rows and
    repeated ids keep a row each; a null id is never a group's smallest id
    unless all ids of the group are null.
    """
    marked = with_fingerprints(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), "text", "mark", shingle)
    marked = stored(marked.select("doc_id", "mark"), "simhash", TEXT_ROWS)
    roots = components(fingerprint_links(marked.select("mark"), max_bits))
    return with_group_minimum(marked, roots)


def with_group_minimum(marked: DataFrame, roots: DataFrame) -> DataFrame:
    """(doc_id, mark, component_id) from marked documents and the linked marks' roots."""
    owners = marked.groupBy("mark").agg(F.min("doc_id").alias("low"))
    grouped = owners.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    lows = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = grouped.select("mark", "root").join(lows, "root").select("mark", "component_id")
    return marked.join(named, "mark").select("doc_id", "mark", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Columns stay as they are, whatever their names. Among repeated rows of the
    smallest id one stays. Rows with a null id stay only if no row of their
    group has an id.
    """
    held = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
    held = stored(with_fingerprints(held.select("row", "at", F.col("row")[text].alias("text")), "text", "mark", shingle).drop("text"), "simhash-docs", TEXT_ROWS)
    keys = held.select(F.col("row")[id].alias("doc_id"), "at", "mark")
    roots = components(fingerprint_links(keys.select("mark"), max_bits))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at"))
    owners = keys.groupBy("mark").agg(first.alias("first"))
    named = owners.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    kept = named.groupBy("root").agg(F.min("first").alias("first")).select("first.at")
    copies = keys.select("at").join(kept, "at", "left_anti")
    return held.join(copies, "at", "left_anti").select("row.*")
