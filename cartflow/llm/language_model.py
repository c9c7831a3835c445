"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is a customer of the restaurant of its context, the word before it;
the end mark is the context of a text's first word.
A customer who opens a new table there is also a customer of the parent
restaurant, which all contexts share; whoever opens a table for a dish that
the parent has never served is an unknown word. Gibbs sampling redraws the
seating, and the numbers of tables are averaged over the samples. All word pairs
of the corpus are counted and seated, in tasks that each hold whole restaurants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.hashing import MULTIPLIERS, mixed, range_hashes
from cartflow.llm.tables import TEXT_ROWS, parts, stored, utf8

#: A restaurant with more than this share of all customers (and BRANCH of them) is
#: seated in branches, so that no task holds much more than others.
BRANCH_SHARE, BRANCH = 1e-3, 100_000
#: So many of the most frequent words are looked up in memory.
COMMON = 1 << 17
DISCOUNT = 0.7
STRENGTH = 1.0
SWEEPS, BURN_IN = 8, 3
#: Rows that are counted or seated at once.
ROWS = 1 << 20
#: Bytes of text that are hashed at once; hashing takes many times as much memory.
SLICE = 1 << 18
#: Tokens whose scores are added to those of their texts at once.
SUMMED = 1 << 18
#: Rows of packed restaurants that reach Python at once.
PACKED_ROWS = 4
END = b"\n"
#: A pair that comes so often in one lot of tokens is dealt as one number, beside the list of its texts.
OFTEN = 512
DEALT = ["bucket", "at", "doc_id", "n_tokens", "n_known", "base", "packed"]


class Lookup:
    """Row numbers of unsigned 64-bit keys, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        slot = self._slot(keys)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        self.keys[slot], self.rows[slot] = keys, np.arange(len(keys))
        lost = np.flatnonzero(self.rows[slot] != np.arange(len(keys)))  # keys whose slot another took
        self.rest = lost[np.argsort(keys[lost])].astype(np.int32)
        self.rest_keys = keys[self.rest]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.rows[slot], -1)
        if len(self.rest):
            missing = np.flatnonzero(found < 0)
            at = np.searchsorted(self.rest_keys, keys[missing]).clip(max=len(self.rest) - 1)
            found[missing] = np.where(self.rest_keys[at] == keys[missing], self.rest[at], -1)
        return found


def slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, token starts, token ends, text of each token), in slices of bounded size.

    A text becomes its lower-cased words, each with a blank, and an end mark;
    blank and mark are the last byte of their token. Long texts are cut at
    blanks and go on in the next slice.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        text = b" ".join([*text.lower().split(), END])
        while text:
            cut = len(text) if len(text) <= SLICE else text.rfind(b" ", 0, SLICE) + 1 or text.find(b" ") + 1
            held.append((i, text[:cut]))
            size += cut
            text = text[cut:]
            if size >= SLICE:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(parts: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(t for _, t in parts), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == END[0]))
    starts = np.r_[0, ends[:-1] + 1]
    past = np.cumsum([len(t) for _, t in parts])
    return data, starts, ends, np.array([i for i, _ in parts])[np.searchsorted(past, ends, "right")]


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the tables that ``customers`` of each row take up, one after another.

    ``opening`` is the weight of a new table. Large groups sit down in parties
    of an eighth of those already seated.
    """
    seated = np.minimum(customers, 1)
    tables = seated.copy()
    while len(open_ := np.flatnonzero(seated < customers)):
        party = np.minimum(customers[open_] - seated[open_], np.maximum(1, seated[open_] // 8))
        weight = opening[open_]
        chance = weight / (weight + seated[open_] - discount * tables[open_])
        tables[open_] += rng.binomial(party, np.clip(chance, 0, 1))
        seated[open_] += party
    return tables


def _tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash, text number) of every token; the end mark hashes like an empty word."""
    for data, starts, ends, owner in slices(texts):
        yield range_hashes(data, starts, ends), owner


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed for a shuffle, first bytes first, so that small numbers take few bytes."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rows(names: np.ndarray, common: int) -> np.ndarray:
    """Row of each common word, -1 for others. A common word's name is its row plus one, another's its hash."""
    return np.where(names <= common, names, 0).astype(np.int64) - 1


def word_counts(texts: DataFrame) -> DataFrame:
    """(code, count) of every token of a table with one column of bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> None:
            code, n = (np.concatenate(x) for x in zip(*held))
            code, back = np.unique(code, return_inverse=True)
            held[:] = [(code, np.bincount(back, n).astype(np.int64))]

        for batch in batches:
            for codes, _ in _tokens(batch.column(0).to_pylist()):
                held.append(np.unique(codes, return_counts=True))
                if len(held) > 8:
                    merged()
        if held:
            merged()
            yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], names=["code", "count"])

    return stored(texts.mapInArrow(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count")), "language-model-words", TEXT_ROWS)


def _deal(shared, buckets: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text, and all tokens with the word before them and their text, by bucket.

    A bucket holds whole restaurants, or whole branches of large ones. Pairs that
    come at least ``least`` times at once have a row of their own.
    """
    find, times, branches = shared.value
    gains = np.log10(times + 1.0)
    at = TaskContext.get().partitionId() << 40
    held: list[list[np.ndarray]] = []

    def in_large(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places after a word with a large restaurant, and that word's row."""
        large = np.flatnonzero((before > 0) & (before <= len(branches)))
        return large, _rows(before[large], len(times))

    def bucket_of(before: np.ndarray, names: np.ndarray) -> np.ndarray:
        large, row = in_large(before)
        keys = before * np.uint64(MULTIPLIERS[0]) + np.uint64(1)
        keys[large] += mixed(names[large]) % branches[row].astype(np.uint64) * np.uint64(MULTIPLIERS[1])
        return (mixed(keys) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)

    def dealt(kind: pa.DataType) -> pa.RecordBatch:
        before, names, owners, bucket = (np.concatenate([h.pop(0) for h in held]) for _ in range(4))
        held.clear()
        large, row = in_large(before)
        pair = row << 32 | (_rows(names[large], len(times)) + 1)
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else order
        n = np.diff(np.r_[starts, len(pair)])
        often = np.flatnonzero((n >= least) & (pair[starts] & 0xFFFFFFFF > 0))
        apart = [large[order[starts[k] : starts[k] + n[k]]] for k in often]
        del row, large, pair, order, starts, n
        lots = [(int(bucket[x[0]]), [_packed(v) for v in (before[x[:1]], names[x[:1]], np.array([(owners[x] & 1).sum(), len(x)]), owners[x] >> 1)]) for x in apart]
        for x in apart:
            bucket[x] = buckets  # after the last one, and so in no lot below
        order = np.argsort(bucket, kind="stable")
        cuts = np.r_[0, np.cumsum(np.bincount(bucket, minlength=buckets)[:buckets])]
        filled = np.flatnonzero(np.diff(cuts))
        lots += [(int(k), [_packed(x[order[cuts[k] : cuts[k + 1]]]) for x in (before, names, owners)]) for k in filled]
        nothing = [pa.nulls(len(lots), t) for t in (pa.int64(), kind, pa.int64(), pa.int64(), pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in lots]), *nothing, pa.array([x for _, x in lots], pa.list_(pa.binary()))], names=DEALT)

    end = (find(np.zeros(1, np.uint64)) + 1).astype(np.uint64)  # an end mark precedes the first text
    kind = None
    for whole in batches:
        kind = whole.schema.types[0]
        for batch in parts(whole, 1000):
            n = batch.num_rows
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            tokens, known, base = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            last = end
            for codes, owner in _tokens(batch.column(1).to_pylist()):
                row = find(codes)
                seen = row >= 0
                tokens += np.bincount(owner, minlength=n)
                known += np.bincount(owner[seen], minlength=n)
                base += np.bincount(owner[seen], gains[row[seen]], n)
                names = np.where(seen, (row + 1).astype(np.uint64), codes)
                before = np.concatenate([last, names[:-1]])
                held.append([before, names, (at + owner) * 2 + learn[owner], bucket_of(before, names)])
                last = names[-1:]
                if sum(len(h[0]) for h in held) >= 2 * ROWS:
                    yield dealt(kind)
            numbers = np.arange(at, at + n)
            columns = [pa.array(numbers % buckets), pa.array(numbers), batch.column(0), *map(pa.array, (tokens, known, base)), pa.nulls(n, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=DEALT)
            at += n
    if held:
        yield dealt(kind)


def _seat_contexts(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seat the restaurants of each bucket; rows of texts are passed on.

    Meanwhile the parent's chances are the words' shares of the corpus; words
    that are not looked up in memory have their average share.
    """
    times, chances = shared.value

    def seated(bucket: int, held: list[list[bytes]]) -> Iterator[tuple[int, list[bytes]]]:
        """The bucket's restaurants, then each frequent pair with one list of its texts, as bucket -1."""
        held.sort(key=len)
        often = [h for h in held if len(h) == 4]
        before, names = (np.concatenate([_unpacked(h[i], np.uint64) for h in held]) for i in (0, 1))
        owners = np.concatenate([np.zeros(0, np.int64), *(_unpacked(h[2], np.int64) for h in held if len(h) == 3)])
        sums = np.array([_unpacked(h[2], np.int64) for h in often], np.int64).reshape(-1, 2)
        single = len(owners)
        customers = np.r_[owners & 1, sums[:, 0]]  # only texts to learn from have customers
        contexts, before = np.unique(before, return_inverse=True)
        words, names = np.unique(names, return_inverse=True)
        pair = before << 32 | names
        del before, names
        order = np.argsort(pair)
        pair = pair[order]
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        context, code = pair[starts] >> 32, words[pair[starts] & 0xFFFFFFFF]
        count = np.add.reduceat(customers[order], starts)
        here = np.bincount(context, count)
        row = _rows(contexts, len(times))
        customers = np.where(row >= 0, np.r_[times, 0][row], here).astype(np.int64)
        whole = customers / np.maximum(here, 1)  # branches have about as many tables as customers
        tables = np.minimum(count, 1)
        total = np.zeros(len(tables), np.int64)
        many = np.flatnonzero(count > 1)
        chance = chances[_rows(code[many], len(times))]
        rng = np.random.default_rng([3, bucket])
        for sweep in range(SWEEPS):
            laid = (np.bincount(context, tables) * whole)[context[many]]
            tables[many] = _seat(count[many], (STRENGTH + DISCOUNT * laid) * chance, DISCOUNT, rng)
            if sweep >= BURN_IN:
                total += tables
        laid = np.bincount(context, total).astype(np.int64)
        sizes = np.add.reduceat((order < single).astype(np.int64), starts)
        yield bucket, [_packed(x) for x in (row, customers, laid, np.bincount(context), code, count, total, sizes, owners[order[order < single]] >> 1)]
        for at in np.flatnonzero(order >= single):
            k, i = np.searchsorted(starts, at, "right") - 1, order[at] - single
            c, one = context[k], np.ones(1, np.int64)
            yield -1, [*(_packed(x) for x in (row[c : c + 1], customers[c : c + 1], laid[c : c + 1], one, code[k : k + 1], count[k : k + 1], total[k : k + 1], sums[i, 1:])), often[i][3]]

    held: list[list[bytes]] = []
    last = None
    for batch in batches:
        texts = batch.filter(batch.column("packed").is_null())
        if texts.num_rows:
            yield texts
        dealt = batch.filter(batch.column("packed").is_valid())
        for i, (bucket, packed) in enumerate(zip(dealt.column("bucket").to_pylist(), dealt.column("packed"))):
            if held and bucket != last:
                yield from (_row(batch.schema, *lot) for lot in seated(last, held))
                held = []
            last = bucket
            held.append(packed.as_py())
    if held:
        yield from (_row(batch.schema, *lot) for lot in seated(last, held))


def _row(schema: pa.Schema, bucket: int, packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), *(pa.nulls(1, t) for t in schema.types[1:-1]), pa.array([packed], pa.list_(pa.binary()))], names=DEALT)


def _restaurants(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """For each bucket its contexts (row, customers, tables, pairs), pairs (word, customers, tables, tokens) and tokens (text).

    Tables are sums over the samples that count.
    """
    for batch in batches:
        for packed in batch.column(0):
            yield [_unpacked(x.as_py(), np.uint64 if i == 4 else np.int64) for i, x in enumerate(packed)]


def _customers(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, laid, customers): customers that a word sends to the parent; tables laid in a large restaurant."""
    codes, large = shared.value
    for row, _, laid, _, names, _, tables, _, _ in _restaurants(batches):
        names, back = np.unique(names[tables > 0], return_inverse=True)
        sent = np.bincount(back, tables[tables > 0], len(names))
        at = _rows(names, len(codes))
        own = np.flatnonzero((row >= 0) & (row < large))
        key = np.concatenate([np.where(at >= 0, np.r_[codes, np.uint64(0)][at], names), codes[row[own]]])
        columns = key.view(np.int64), np.r_[np.zeros(len(names)), laid[own]], np.r_[sent, np.zeros(len(own))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c / (SWEEPS - BURN_IN)) for c in columns[1:])], names=["code", "laid", "customers"])


def _added(texts: np.ndarray, sums: np.ndarray, owners: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums for sorted ``texts`` with the ``scores`` of more tokens; ``sums`` is changed in place."""
    owners, back = np.unique(owners, return_inverse=True)
    scores = np.bincount(back, scores, len(owners))
    place = np.searchsorted(texts, owners)
    new = np.r_[texts, -1][place] != owners
    sums[place[~new]] += scores[~new]
    if not new.any():
        return texts, sums
    return np.insert(texts, place[new], owners[new]), np.insert(sums, place[new], scores[new])


def _judge(shared, common: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(at, score) of each text's common words, or (at, code, own, passed) of each other word.

    A word's probability is ``own``, its share in its context, and ``passed`` times that in the parent.
    """
    alone, whole = shared.value
    sums = np.zeros(0, np.int64), np.zeros(0)

    def judged(restaurants: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The text of each token, and what is known of its word."""
        row, customers, laid, pairs, names, count, tables, sizes, owners = restaurants
        laid = laid / (SWEEPS - BURN_IN)
        large = np.flatnonzero((row >= 0) & (row < len(whole)))
        laid[large] = whole[row[large]]
        passed = np.repeat((STRENGTH + DISCOUNT * laid) / (STRENGTH + customers), pairs)
        own = (count - DISCOUNT * tables / (SWEEPS - BURN_IN)) / np.repeat(STRENGTH + customers, pairs)
        word = _rows(names, len(alone))
        chosen = (word >= 0) == common
        owners, n = owners[np.repeat(chosen, sizes)], sizes[chosen]
        if common:
            return owners, np.repeat(np.log10(own[chosen] + passed[chosen] * alone[word[chosen]]), n)
        return owners, *(np.repeat(x[chosen], n) for x in (names.view(np.int64), own.astype(np.float32), passed.astype(np.float32)))

    for columns in map(judged, _restaurants(batches)):
        if not common:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["at", "code", "own", "passed"])
            continue
        for start in range(0, len(columns[0]), SUMMED):
            sums = _added(*sums, *(x[start : start + SUMMED] for x in columns))
            if len(sums[0]) >= 2 * ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["at", "score"])
                sums = np.zeros(0, np.int64), np.zeros(0)
    if len(sums[0]):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["at", "score"])


def _seat_parent(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the parent restaurant's tables for each word, whose customers are the last column."""
    rng = np.random.default_rng([5, TaskContext.get().partitionId()])
    for batch in batches:
        customers = np.rint(batch.column(batch.num_columns - 1).to_numpy()).astype(np.int64)
        opening = np.full(len(customers), (STRENGTH + DISCOUNT * words) / words)
        tables = sum(_seat(customers, opening, DISCOUNT, rng) for _ in range(SWEEPS - BURN_IN)) / (SWEEPS - BURN_IN)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.float64())], names=[*batch.schema.names, "tables"])


def language_model_scores(docs: DataFrame, learn: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Rows where the boolean expression ``learn`` holds are the training corpus.
    Tokens are lower-cased words and one end mark. ``score`` is the model's
    log10 probability of the whole text, where any word that the corpus lacks is
    the event of an unknown word; ``base_score`` is that of single words with
    one added to every count. Perplexity is 10 ** (-score / n_tokens). Null and
    empty texts are their end mark; repeated rows keep a row each. With an
    empty training corpus every word is unknown, at probability one.
    """
    rows = docs.select(F.col(id).alias("doc_id"), utf8(text).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    texts = rows.where("learn").select("text")
    counts = word_counts(texts)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    common = counts.orderBy(F.desc("count"), "code").limit(COMMON).toArrow()
    codes, times = common["code"].to_numpy().view(np.uint64), common["count"].to_numpy()
    least = int(times[-1]) + 1 if len(times) == COMMON else 1
    codes, times = codes[times >= least], times[times >= least]
    size = max(BRANCH, BRANCH_SHARE * total["n"])
    branches = np.ceil(times[times > size] / size).astype(np.int64)
    rare_share = (total["n"] - times.sum()) / max(1, total["words"] - len(times))
    chances = np.r_[times, rare_share] / max(1, total["n"])  # the last one is found for words not in memory
    find = Lookup(codes)
    share = docs.sparkSession.sparkContext.broadcast
    buckets = total["n"] // ROWS + 1
    schema = f"bucket long, at long, doc_id {rows.dtypes[0][1]}, n_tokens long, n_known long, base double, packed array<binary>"
    dealt = rows.mapInArrow(partial(_deal, share((find, times, branches)), buckets, OFTEN), schema).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    seated = stored(dealt.mapInArrow(partial(_seat_contexts, share((times, chances))), schema), "language-model-tables", TEXT_ROWS)
    restaurants = seated.where("packed is not null").select("packed")

    customers = seated.where("bucket >= 0 and packed is not null").select("packed").mapInArrow(partial(_customers, share((codes, len(branches)))), "code long, laid double, customers double")
    customers = stored(customers.groupBy("code").agg(F.sum("laid").alias("laid"), F.sum("customers").alias("customers")), "language-model-customers", PACKED_ROWS)
    words = counts.join(customers, "code").select("code", "count", "laid", "customers")
    words = stored(words.mapInArrow(partial(_seat_parent, total["words"]), "code long, count long, laid double, customers double, tables double"), "language-model-parent")
    parent = words.agg(F.coalesce(F.sum("customers"), F.lit(0.0)).alias("customers"), F.coalesce(F.sum("tables"), F.lit(0.0)).alias("tables")).first()
    seats = STRENGTH + parent["customers"]
    unknown = (STRENGTH + DISCOUNT * parent["tables"]) / seats
    alone = (F.col("customers") - DISCOUNT * F.col("tables")) / seats

    frequent = words.where(F.col("count") >= least).select("code", "laid", alone.alias("alone")).toArrow()
    place = find(frequent["code"].to_numpy().view(np.uint64))
    values = np.zeros((2, len(codes)))
    values[:, place] = frequent["alone"].to_numpy(), frequent["laid"].to_numpy()
    shared = share((values[0], values[1, : len(branches)]))
    # Each task sends a sum for nearly every text, so there are no more tasks than cores.
    of_common = restaurants.coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(partial(_judge, shared, True), "at long, score double").select("at", F.lit(0).alias("more"), F.lit(0.0).alias("more_base"), "score")
    # Each rare word has a small share of all, so no key of this join is large.
    rare = restaurants.mapInArrow(partial(_judge, shared, False), "at long, code long, own float, passed float")
    rare = rare.join(words.where(F.col("count") < least).select("code", "count", alone.alias("alone")), "code", "left")
    of_rare = rare.select(
        "at",
        F.col("count").isNotNull().cast("int").alias("more"),
        F.log10(F.coalesce("count", F.lit(0)) + 1.0).alias("more_base"),
        F.log10(F.col("own") + F.col("passed") * F.coalesce("alone", F.lit(unknown))).alias("score"),
    )
    sums = of_common.unionByName(of_rare).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("more", "more_base", "score")))
    sums = stored(sums, "language-model-sums", PACKED_ROWS)
    return seated.where("packed is null").drop("packed", "bucket").join(sums, "at").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(total["n"] + total["words"] + 1))).alias("base_score"),
        "score",
    )
