"""Toxicity scoring with a learned lexicon and a spelling-tolerant matcher.

A lexicon of abusive words and word stems is learned from labelled documents.
Every document is then read whole: a Levenshtein automaton, intersected with
the lexicon's trie, finds terms that are spelled right or nearly right, and
the words around a hit tell a quotation from abuse.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.tables import TEXT_ROWS, parts, stored, utf8

WORD = re.compile(r"[^\W_]+")
STEMS = range(4, 8)
#: Opening quotation marks, each with the marks that close it.
QUOTES = {'"': '"', "'": "'", "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "’": "’", "`": "`'"}
#: Quotation marks other than apostrophes between two letters.
MARK = re.compile("(?<![^\\W\\d_])['’]|['’](?![^\\W\\d_])|[\"“”„«»‘`]")
#: Words on either side of a hit that are looked at.
CONTEXT = 4
#: What a hit counts for when it is quoted.
QUOTED = 0.4
#: Labelled documents that must show a word before terms they use innocently.
WITNESSES = 3
#: Automaton states that are kept, and terms that a task counts before it passes them on.
STATES, TERMS = 50_000, 100_000
#: Chance of abuse in a document without any hit.
FLOOR = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Learned terms with their weights (0 to 1). A stem matches every longer word."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    #: Chance that a near miss of a term is abuse.
    misspelled: float = 0.68
    #: Words that look like a misspelled term but stand in clean documents.
    innocent: frozenset[str] = frozenset()
    #: How many of those words lie near each term.
    neighbours: dict[str, int] = field(default_factory=dict)
    #: What a hit counts for after a word that announces someone else's words.
    reporting: dict[str, float] = field(default_factory=dict)


def allowed_edits(term: str) -> int:
    """How many edits a misspelled form may be away from its term."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


def quotations(text: str) -> list[tuple[int, int]]:
    """Places of the opening and the closing mark of every quotation, by closing mark.

    A mark opens before a word and closes after one; guillemets may stand apart.
    """
    opened: dict[str, int] = {}
    found = []
    for m in MARK.finditer(text):
        mark, before, after = m[0], text[max(0, m.start() - 1) : m.start()], text[m.end() : m.end() + 1]
        apart = mark in "«»"
        start = next((o for o in reversed(opened) if mark in QUOTES[o]), None)
        if start and (apart or not before.isspace()):
            found.append((opened.pop(start), m.start()))
        elif not before.isalnum() and after and (apart or not after.isspace()):
            opened.pop(mark, None)
            opened[mark] = m.start()
    return found


class Matcher:
    """The product of a lexicon trie and a Levenshtein automaton, built as it is walked.

    A state is the set of trie nodes a word may have led to, each with the
    edits spent. States and their transitions are kept, so a word costs one
    look-up a character and most words end in the dead state early.
    """

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        self.most: list[int] = [0]  # edits that the terms below a node allow
        for entries, ends in ((lexicon.words, self.term), (lexicon.stems, self.stem)):
            for entry in sorted(entries):
                node, edits = 0, allowed_edits(entry) if ends is self.term else 0
                self.most[0] = max(self.most[0], edits)
                for c in entry:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.term.append(None)
                        self.stem.append(None)
                        self.most.append(0)
                    node = self.children[node][c]
                    self.most[node] = max(self.most[node], edits)
                ends[node] = entry
        self.steps: dict[tuple, dict[str, tuple]] = {}
        self.known: dict[str, tuple[str, int] | None] = {}
        self.start = self._closed({0: 0})

    def _closed(self, found: dict[int, int]) -> tuple:
        """``found`` (node to edits) with the nodes reached by skipping letters of a term."""
        todo = list(found.items())
        for node, spent in todo:
            if spent < self.most[node]:
                for child in self.children[node].values():
                    if spent + 1 <= self.most[child] and spent + 1 < found.get(child, 99):
                        found[child] = spent + 1
                        todo.append((child, spent + 1))
        return tuple(sorted(found.items()))

    def _step(self, state: tuple, c: str) -> tuple:
        found: dict[int, int] = {}
        for node, spent in state:
            for letter, child in self.children[node].items():
                cost = spent + (letter != c)
                if cost <= self.most[child] and cost < found.get(child, 99) or cost == 0:
                    found[child] = min(cost, found.get(child, 99))
            if spent + 1 <= self.most[node] and spent + 1 < found.get(node, 99):
                found[node] = spent + 1
        return self._closed(found)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term for ``word`` and its distance, or None."""
        if word in self.known:
            return self.known[word]
        best, node, state = None, 0, self.start
        for c in word:
            # A stem must be spelled right, so one path through the trie is enough to follow.
            if node >= 0 and self.stem[node]:
                best, state = (self.stem[node], 0), ()
                break
            node = self.children[node].get(c, -1) if node >= 0 else -1
            steps = self.steps.setdefault(state, {})
            state = steps[c] if c in steps else steps.setdefault(c, self._step(state, c))
            if not state:
                break
        ends = [(spent, self.term[n]) for n, spent in state if self.term[n] and spent <= allowed_edits(self.term[n])]
        if ends:
            spent, term = min(ends)
            best = (term, spent)
        if best and best[1] and word in self.lexicon.innocent:
            best = None
        if len(self.known) >= 200_000:
            self.known.clear()
        if len(self.steps) >= STATES:
            self.steps.clear()
        self.known[word] = best
        return best

    def hits(self, text: str) -> list[tuple[str, str, int, float, list[str]]]:
        """(word, term, edits, weight, words before it) for every hit of a whole text, in order.

        The weight is below one for a hit that is quoted or reported.
        """
        low = text.lower()
        words = WORD.findall(low)
        bad = {w for w in set(words) if self.match(w)}
        if not bad:
            return []
        out, places, marks = [], list(WORD.finditer(low)), quotations(low)
        closed = [end for _, end in marks]
        for i, m in enumerate(places):
            if m[0] in bad:
                before = [x[0] for x in places[max(0, i - CONTEXT) : i]]
                left = places[i - CONTEXT - 1].end() if i > CONTEXT else 0
                right = places[i + CONTEXT + 1].start() if i + CONTEXT + 1 < len(places) else len(low)
                around = marks[bisect_left(closed, m.end()) : bisect_right(closed, right)]
                quoted = any(left <= start < m.start() for start, _ in around)
                reported = min((self.lexicon.reporting.get(b, 1.0) for b in before), default=1.0)
                out.append((m[0], *self.match(m[0]), min(reported, QUOTED if quoted else 1.0), before))
        return out

    def score(self, hits: Iterable[tuple[str, str, int, float, list[str]]]) -> float:
        """Chance that at least one hit is abuse; each distinct word counts once.

        A near miss counts for less the more innocent words lie near its term. For a
        term of four letters it counts as if it had one more edit.
        """
        clean, best = 1 - FLOOR, {}
        for word, term, edits, weight, _ in hits:
            if edits:
                weight *= (self.lexicon.misspelled * 2 / (2 + self.lexicon.neighbours.get(term, 0))) ** (edits + (len(term) < 5))
            weight *= self.lexicon.words.get(term) or self.lexicon.stems.get(term, 0)
            best[word] = max(best.get(word, 0), weight)
        for weight in best.values():
            clean *= 1 - weight
        return 1 - clean


def _terms(text: str) -> Counter:
    """Words (ending in a blank) and stems of a text, with the distinct words behind each."""
    words = set(WORD.findall(text.lower()))
    return Counter([w + " " for w in words] + [w[:k] for w in words for k in STEMS if k < len(w)])


def learn_lexicon(labelled: DataFrame, max_rows: int = 12_000, min_precision: float = 0.97) -> Lexicon:
    """Learn abusive words and stems from rows (key, text, toxic).

    At most ``max_rows`` labelled rows are used, those with the smallest hash
    of their key. A term is kept when it stands in three toxic documents or
    more, nearly always in toxic ones, and too often for chance, given how many
    terms are tried; a stem counts once for every word that it begins. A stem that
    one word accounts for gives way to that word; a longer stem gives way to a
    shorter one. Words that a stem begins stay terms, since only words may be
    misspelled. Words that stand before hits in clean documents, and hardly ever
    in toxic ones, are learned as announcing a quotation, whatever the language.
    Rows without a label are left out; with no toxic rows the lexicon is empty.
    """
    rows = labelled.where("toxic is not null").select(F.col("toxic").cast("int").alias("toxic"), utf8("text").alias("text"), F.xxhash64(F.col("key")).alias("at"))
    sample = rows.orderBy("at").limit(max_rows).repartition(F.col("at"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = (Counter(), Counter()), Counter()  # the empty term counts the texts

        def passed_on() -> pa.RecordBatch:
            terms = list(seen[0].keys() | seen[1].keys())
            counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (*seen, docs)]
            for c in (*seen, docs):
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], names=["term", "clean", "toxic", "docs"])

        for part in (p for batch in batches for p in parts(batch)):
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                terms = _terms(text.decode("utf-8", "replace"))
                terms[""] = 1
                seen[toxic > 0].update(terms)
                if toxic > 0:
                    docs.update(terms.keys())
            if len(seen[0]) + len(seen[1]) > TERMS:
                yield passed_on()
        yield passed_on()

    counted = sample.select("toxic", "text").mapInArrow(count, "term string, clean long, toxic long, docs long")
    counted = counted.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "docs"))).persist()
    try:
        totals = counted.where("term = ''").first()
        if totals is None or not totals["toxic"]:
            return Lexicon()
        share = min(0.5, totals["toxic"] / (totals["toxic"] + totals["clean"]))
        least = max(3, math.log(counted.count()) / -math.log(share))
        # The sample is bounded, and so are the terms that come back.
        kept = counted.where((F.col("term") != "") & (F.col("docs") >= 3) & (F.col("toxic") >= least) & (F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean")))).collect()
        support = {r["term"]: r["toxic"] for r in kept}
        weights = {r["term"]: (r["toxic"] + 1) / (r["toxic"] + r["clean"] + 1.05) for r in kept}
        words = {t[:-1]: weights[t] for t in support if t.endswith(" ")}
        stems: dict[str, float] = {}
        for t in sorted((t for t in support if not t.endswith(" ")), key=len):
            own = max((support[w + " "] for w in words if w.startswith(t)), default=0)
            if own < 0.7 * support[t] and not any(t[:k] in stems for k in range(1, len(t))):
                stems[t] = weights[t]
        lexicon = Lexicon(words, stems)
        near = Matcher(lexicon)
        is_near = F.udf(lambda t: bool((m := near.match(t[:-1])) and m[1]), "boolean")
        clean = counted.where("clean > 0 and term like '% '").where(is_near("term")).select("term")
        innocent = frozenset(r["term"][:-1] for r in clean.collect())
        lexicon = Lexicon(words, stems, innocent=innocent, neighbours=dict(Counter(near.match(word)[0] for word in innocent)))
        return replace(lexicon, reporting=_reporting_words(sample, lexicon))
    finally:
        counted.unpersist()


def _reporting_words(sample: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """What a hit counts for after each word that mostly precedes hits in clean documents.

    Every document counts a word once. The weight is the share of toxic
    documents among those where the word precedes a hit, with one added to both kinds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, seen = Matcher(lexicon), (Counter(), Counter())
        for part in (p for batch in batches for p in parts(batch)):
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seen[toxic > 0].update({word for hit in matcher.hits(text.decode("utf-8", "replace")) if not hit[2] for word in hit[4]})
        words = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)], names=["word", "clean", "toxic"])

    found = sample.select("toxic", "text").mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    weight = (F.col("toxic") + 1) / (F.col("clean") + F.col("toxic") + 2)
    return {r["word"]: r["weight"] for r in found.where(F.col("clean") >= WITNESSES).select("word", weight.alias("weight")).where(F.col("weight") < QUOTED).collect()}


def toxicity(text: str, lexicon: Lexicon) -> Column:
    """Struct column (score, terms) for a text column, read whole.

    ``score`` runs from 0 to 1; ``terms`` lists the words hit, in order. Null
    and empty texts have no hits and the lowest score.
    """

    made: list[Matcher] = []  # one for all batches of a task

    @F.arrow_udf("score double, terms array<string>")
    def judge(texts: pa.Array) -> pa.Array:
        matcher = made[0] if made else made.append(Matcher(lexicon)) or made[0]
        scores, terms = [], []
        for part in parts(texts):
            for t in part.to_pylist():
                hits = matcher.hits(t.decode("utf-8", "replace"))
                scores.append(matcher.score(hits))
                terms.append([h[0] for h in hits])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))], names=["score", "terms"])

    return judge(utf8(text))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay.

    Rows with a null or an empty text stay, and repeated rows stay or go
    together. Only digests of rejected texts are gathered; the rows themselves
    never pass through Python.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            for part in parts(batch):
                bad = [matcher.score(matcher.hits(t.decode("utf-8", "replace"))) >= threshold for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(bad, pa.bool_()))], names=["digest"])

    texts = docs.where(F.length(text) > 0).select(F.md5(text).alias("digest"), utf8(text).alias("text"))
    rejected = stored(texts.mapInArrow(judge, "digest string").distinct(), "toxicity", TEXT_ROWS)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(rejected, F.md5(F.col("row")[text]) == F.col("digest"), "left_anti").select("row.*")
