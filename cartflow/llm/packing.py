"""Packing tokenised documents into as few full sequences as possible.

How often each piece length occurs is all that the solver needs. A linear
programme covers that histogram with fractions of configurations (sets of
lengths that fill one sequence): a knapsack programme finds the most valuable
configuration at the current prices, and multiplicative updates lower the
prices of lengths that are ahead. The solution is rounded once, and what it
leaves over goes best-fit into the gaps. Every piece then
looks up its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartflow.llm.tables import TEXT_ROWS, parts, stored, utf8

#: Characters whose lower case, normal form and class are the same in every
#: Unicode library: printable ASCII, its white space, and precomposed letters.
PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-įĲ-ňŊ-ž]*")
#: What the vocabulary's own split makes of lower-cased plain text.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\\sa-z0-9ß-öø-ž]+")
MOST_KNOWN = 400_000


class Encoder:
    """Token ids of whole texts by a word-level BPE vocabulary, each word encoded once.

    White space always ends a word here, so a text's ids are its words' ids in
    order. Words outside plain text go through the complete tokenizer.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(file)
        self.model = self.whole.model
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}
        self.known: dict[str, bytes] = {}
        self.odd: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
        packed = np.array(ids, "<u4").tobytes()
        if len(self.known) < MOST_KNOWN:
            self.known[word] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        known = self.known
        return b"".join([known[w] if w in known else self._word(w) for w in PIECES.findall(text.lower())])

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if PLAIN.fullmatch(text) and "<|" not in text:
            return self._plain(text)
        out = []
        for run in re.split("([ \n]+)", text):
            if PLAIN.fullmatch(run) and "<|" not in run:
                out.append(self._plain(run))
            else:
                if run not in self.odd:
                    if len(self.odd) >= MOST_KNOWN // 10:
                        self.odd.clear()
                    self.odd[run] = np.array(self.whole.encode(run, add_special_tokens=False).ids, "<u4").tobytes()
                out.append(self.odd[run])
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """One encoder, with the words it knows, for all tasks of a worker."""
    return Encoder(file)


def token_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", most: int = 4096, end: int = 1, ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) and, on request, ids, for every piece.

    A document's tokens are its ids and ``end``. Documents of more than
    ``most`` tokens are cut after every ``most``; null and empty texts are the
    end token alone. ``tokenizer`` is a vocabulary file that every executor has.
    """
    kind = docs.select(id).dtypes[0][1]
    last = struct.pack("<I", end)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in (p for whole in batches for p in parts(whole)):
            rows = []
            for at, t in enumerate(batch.column(1).to_pylist()):
                tokens = encode(t.decode("utf-8", "replace")) + last
                for k, i in enumerate(range(0, len(tokens), 4 * most)):
                    part = tokens[i : i + 4 * most]
                    rows.append((at, k, i // 4, len(part) // 4, zlib.crc32(part), part if ids else None))
            if rows:
                at, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 4 + ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + ids],
                )

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return docs.select(F.col(id).alias("doc_id"), utf8(text).alias("text")).mapInArrow(cut, schema)


def _best_configuration(values: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: how many of each size (0 is unused) to take for the highest value."""
    room = len(values) - 1
    best, pick = np.zeros(room + 1), np.zeros(room + 1, int)
    back = best[::-1]  # back[room - c + size] is best[c - size]
    for c in range(1, room + 1):
        total = back[room - c + 1 :] + values[1 : c + 1]
        k = total.argmax()
        best[c] = best[c - 1]
        if total[k] > best[c]:
            best[c], pick[c] = total[k], k + 1
    taken, c = np.zeros(room + 1, int), room
    while c:
        if pick[c]:
            taken[pick[c]] += 1
            c -= pick[c]
        else:
            c -= 1
    return taken


def fractional_cover(demand: np.ndarray, step: float = 1.0, rate: float = 1.0) -> list[tuple[float, np.ndarray]]:
    """Solve the configuration programme for ``demand`` (pieces by size class).

    Returns (amount, sizes taken) of configurations that together cover the
    demand exactly. Each round takes the configuration of the highest value,
    until one of its classes has gained the share ``step``. A class's price
    falls exponentially with its coverage. Prices start a little above
    proportion to size, so that large pieces are not left to the end.
    """
    worth, least = np.arange(len(demand)) ** 1.1, np.maximum(demand, 1)
    left, found = demand.astype(float), []
    while (open_ := left > 1e-9 * least).any():
        ahead = 1 - left / least
        taken = _best_configuration(np.where(open_, worth * np.exp(-rate * (ahead - ahead[open_].mean())), 0.0))
        used = taken > 0
        amount = float((np.minimum(left, step * demand)[used] / taken[used]).min())
        left -= amount * taken
        found.append((amount, taken))
    return found


def plan_sequences(histogram: dict[int, int], capacity: int = 4096, unit: int = 8, **options) -> list[tuple[int, tuple[int, ...]]]:
    """(copies, piece lengths) of sequences that hold every piece of ``histogram``.

    The result's size depends on the number of distinct lengths, at most
    ``capacity``, and not on how many pieces there are. Lengths are priced in
    classes of ``unit`` tokens, rounded up. The amounts of the fractional
    solution are rounded down once; what remains goes best-fit into the gaps.
    """
    room = capacity // unit
    runs: list[list[list[int]]] = [[] for _ in range(room + 1)]  # by class: [length, pieces left]
    demand = np.zeros(room + 1, np.int64)
    for length, n in sorted(histogram.items()):
        runs[min(room, -(-length // unit))].append([length, n])
        demand[min(room, -(-length // unit))] += n
    gaps: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]  # by free tokens

    for amount, taken in fractional_cover(demand, **options):
        copies = int(amount + 1e-6)
        while copies:
            picks = [(runs[size], int(taken[size])) for size in np.flatnonzero(taken)]
            # As many alike as the longest run of each class allows, or one of mixed lengths.
            alike = max(1, min(copies, *(run[-1][1] // each for run, each in picks)))
            lengths = []
            for run, each in picks:
                for _ in range(each):
                    lengths.append(run[-1][0])
                    run[-1][1] -= alike
                    if not run[-1][1]:
                        run.pop()
            gaps[capacity - sum(lengths)].append((alike, tuple(lengths)))
            copies -= alike

    for length, n in sorted((tuple(r) for size in runs for r in size), reverse=True):
        free = length
        while n:
            while free <= capacity and not gaps[free]:
                free += 1
            if free > capacity:  # nothing open has room: fill new sequences with this length
                each = capacity // length
                if n >= each:
                    gaps[capacity - each * length].append((n // each, (length,) * each))
                if n % each:
                    gaps[capacity - n % each * length].append((1, (length,) * (n % each)))
                break
            copies, lengths = gaps[free].pop()
            now = min(copies, n)
            gaps[free - length].append((now, (*lengths, length)))
            if copies > now:
                gaps[free].append((copies - now, lengths))
            n -= now
    return [row for rows in gaps for row in rows]


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces a sequence, offset), by length and rank."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for copies, lengths in plan:
        offset = 0
        for length in sorted(set(lengths)):
            each = lengths.count(length)
            rows.append((length, rank.get(length, 0), sequence, each, offset))
            rank[length] = rank.get(length, 0) + each * copies
            offset += each * length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each piece's rank among the task's pieces of its length."""
    seen = np.zeros(0, np.int64)
    task = TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column(1).to_numpy()
        if not len(lengths):
            continue
        seen = np.concatenate([seen, np.zeros(max(0, int(lengths.max()) + 1 - len(seen)), np.int64)])
        order = np.argsort(lengths, kind="stable")
        starts = np.searchsorted(lengths[order], lengths[order])
        nth = np.empty(len(lengths), np.int64)
        nth[order] = np.arange(len(lengths)) - starts + seen[lengths[order]]
        seen += np.bincount(lengths, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(nth)], names=["piece", "length", "task", "nth"])


def pack(pieces: DataFrame, capacity: int = 4096, **options) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies.

    ``pieces`` has a column length, from 1 to ``capacity``; a column named
    sequence_id or offset is replaced. Sequences are filled from offset 0
    without gaps, and no piece is split. An empty table stays empty.
    """
    rows = pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long").alias("length"))
    inner = rows.schema["piece"].dataType.simpleString()
    numbered = stored(rows.mapInArrow(_number, f"piece {inner}, length long, task int, nth long"), "packing", TEXT_ROWS)
    counts = numbered.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    offsets = counts.select("length", "task", before.alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # capacity rows at most
    slots = _slots(plan_sequences(histogram, capacity, **options))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        wide = np.int64(1) << 48
        row = slots[np.searchsorted(slots[:, 0] * wide + slots[:, 1], length * wide + rank, "right") - 1]
        turn, within = np.divmod(rank - row[:, 1], row[:, 3])
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + turn), pa.array(row[:, 4] + within * length)], names=["sequence_id", "offset"])

    placed = numbered.join(offsets, ["length", "task"]).select("piece", place("length", F.col("before") + F.col("nth")).alias("place"))
    others = [F.col("piece")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*others, "place.sequence_id", "place.offset")
