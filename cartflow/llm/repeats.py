"""Removing passages that an earlier document already holds.

Passages that recur are confirmed first. Every window of words is represented
by the smallest hash among its short word sequences, so equal windows share
their representative. Representatives that stand in several documents set a bit
in a filter of fixed size, and only windows that pass it are compared as wholes:
a full filter costs time, never a result. The confirmed phrases of each block of
documents are then compiled into an Aho-Corasick automaton, a shard of the
dictionary that holds just what its documents need, and the documents stream
through it to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cartflow.llm.hashing import MULTIPLIERS, mixed, range_hashes, word_spans
from cartflow.llm.tables import utf8

#: Words of the sequences whose smallest hash represents a window.
SEED = 5
SLICE = 1 << 21
#: Bits of the filter, as a power of two: 64 MB. It travels compressed.
FILTER = 29
#: Most phrases in one automaton, unless one document has more: a node's branches are
#: searched one by one, so small automata are fast.
SHARD = 3_000


@F.arrow_udf(BinaryType())
def _squeezed(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle."""
    squeeze = zstandard.ZstdCompressor(level=5).compress
    return pa.array([squeeze(t) for t in texts.to_pylist()], pa.binary())


def _texts(column: pa.Array) -> list[bytes]:
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(t) for t in column.to_pylist()]


class Windows:
    """Windows of ``size`` words over some texts: first word, text and representative."""

    def __init__(self, texts: list[bytes], size: int):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        starts, ends = word_spans(data)
        past = np.cumsum([len(t) + 1 for t in texts])
        owner = np.searchsorted(past, starts, "right")
        self.words = range_hashes(data, starts, ends)
        self.first_word = np.searchsorted(owner, np.arange(len(texts)))
        n = max(0, len(owner) - size + 1)
        self.start = np.flatnonzero(owner[:n] == owner[size - 1 :][:n])
        self.owner = owner[self.start]
        seed = min(SEED, size)
        at = np.arange(max(0, len(owner) - seed + 1))
        seeds = range_hashes(self.words, at, at + seed)
        least = seeds[:n].copy()
        for k in range(1, size - seed + 1):
            np.minimum(least, seeds[k : k + n], out=least)
        self.representative = least[self.start]


def _slices(sizes: list[int]) -> Iterator[slice]:
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= SLICE:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def _representatives(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seed, doc_id) of each text, without immediate repeats."""
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for part in _slices([len(t) for t in texts]):
            w = Windows(texts[part], size)
            if len(w.start):
                new = np.r_[True, (w.representative[1:] != w.representative[:-1]) | (w.owner[1:] != w.owner[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(w.representative[new].view(np.int64)), batch.column(0).take(pa.array(w.owner[new] + part.start))], names=["seed", "doc_id"])


def shared_seeds(texts: DataFrame, size: int) -> bytes:
    """Compressed filter with the bit of every representative that stands in several documents."""
    seeds = texts.mapInArrow(partial(_representatives, size), "seed long, doc_id long")
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    bit = F.shiftrightunsigned("seed", 64 - FILTER)
    bits = shared.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER}) & 63 as int))")).alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER - 6), np.int64)
    words[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return zstandard.ZstdCompressor(level=1).compress(words.tobytes())


def _candidates(size: int, filter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, doc_id, place): the distinct windows of each text that pass the filter.

    ``place`` holds the text's mark in its upper half and the first word's number.
    """
    bits = np.frombuffer(zstandard.ZstdDecompressor().decompress(filter.value), np.uint8)
    for batch in batches:
        texts = batch.column(2).to_pylist()
        for part in _slices([len(t) for t in texts]):
            w = Windows(texts[part], size)
            bit = w.representative >> np.uint64(64 - FILTER)
            shared = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            if not len(shared):
                continue
            h = range_hashes(w.words, w.start[shared], w.start[shared] + size)
            _, one = np.unique(mixed(h + w.owner[shared].astype(np.uint64) * np.uint64(MULTIPLIERS[0])), return_index=True)
            one.sort()
            owner = w.owner[shared[one]]
            mark = batch.column(1).to_numpy()[owner + part.start].astype(np.int64)
            place = (mark << 32) + w.start[shared[one]] - w.first_word[owner]
            yield pa.RecordBatch.from_arrays([pa.array(h[one].view(np.int64)), batch.column(0).take(pa.array(owner + part.start)), pa.array(place)], names=["window", "doc_id", "place"])


def _covered(docs: list[tuple[list[bytes], int, list[tuple[int, int]]]], size: int) -> list[np.ndarray]:
    """For each (words, doc_id, phrases): which words lie in an earlier document's phrase.

    A phrase is given by its first place in the document and the earliest
    document that holds it.
    """
    symbols: dict[bytes, int] = {}
    shard = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    spelled = []
    for words, _, phrases in docs:
        spelled.append(tuple([symbols.setdefault(w, len(symbols) + 1) for w in words]) if phrases else ())
        for start, first in phrases:
            shard.add_word(spelled[-1][start : start + size], first)
    if len(shard):
        shard.make_automaton()
    out = []
    for (words, doc_id, phrases), text in zip(docs, spelled):
        edges = np.zeros(len(words) + 1, np.int32)
        if phrases:
            ends = np.array([end for end, first in shard.iter(text) if first < doc_id], np.int64)
            np.add.at(edges, ends - size + 1, 1)
            np.add.at(edges, ends + 1, -1)
        out.append(np.cumsum(edges)[:-1] > 0)
    return out


def _removed(size: int, with_text: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream blocks of documents through their automaton."""

    def finished(rows: list) -> pa.RecordBatch:
        covered = _covered([(words, doc_id, phrases) for doc_id, words, phrases in rows], size)
        kept = [b" ".join([w for w, gone in zip(words, c.tolist()) if not gone] if c.any() else words) for (_, words, _), c in zip(rows, covered)]
        columns = [
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([len(r[1]) for r in rows], pa.int64()),
            pa.array([int(c.sum()) for c in covered], pa.int64()),
            pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
        ]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
        if with_text:
            columns.append(pa.array([k.decode("utf-8", "replace") for k in kept]))
            names.append("kept")
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        for part in _slices([3 * n for n in pc.binary_length(batch.column(1)).to_pylist()]):
            rows, phrases = [], 0
            piece = batch.slice(part.start, part.stop - part.start)
            sizes = pc.fill_null(pc.list_value_length(piece.column(2)), 0).to_numpy(zero_copy_only=False)
            starts, firsts = (x.to_pylist() for x in piece.column(2).flatten().flatten())
            for doc_id, text, n, end in zip(piece.column(0).to_pylist(), _texts(piece.column(1)), sizes, np.cumsum(sizes)):
                found = list(zip(starts[end - n : end], firsts[end - n : end]))
                if rows and phrases + len(found) > SHARD:
                    yield finished(rows)
                    rows, phrases = [], 0
                rows.append((doc_id, text.split(), found))
                phrases += len(found)
            if rows:
                yield finished(rows)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 13, with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256[, kept]) for every row of ``docs``.

    Each word inside a window of ``size`` words that also stands in a document
    with a smaller id is removed. Words are runs between ASCII white space;
    ``kept`` joins the rest by one blank. Ids are whole numbers. Repeated rows
    keep a row each and do not remove one another; rows with a null id and
    null, empty or short texts keep everything.
    """
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), utf8(text).alias("text"))
    # The mark tells rows apart that share an id but not their text.
    rows = rows.select("doc_id", F.hash("text").alias("mark"), "text")
    known = rows.where("doc_id is not null")
    filter = docs.sparkSession.sparkContext.broadcast(shared_seeds(known, size))
    windows = known.mapInArrow(partial(_candidates, size, filter), "window long, doc_id long, place long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    repeated = windows.join(first, "window").where("first < doc_id")
    phrase = F.struct(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("start"), "first")
    phrases = repeated.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("mark")).agg(F.collect_set(phrase).alias("phrases"))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    squeezed = rows.select("doc_id", "mark", _squeezed("text").alias("text"))
    return squeezed.join(phrases, ["doc_id", "mark"], "left").select("doc_id", "text", "phrases").mapInArrow(partial(_removed, size, with_text), schema)
