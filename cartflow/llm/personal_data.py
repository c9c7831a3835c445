"""Personal data by weak supervision, in DataFrame expressions only.

Formats that define themselves (mail and IP addresses, card and telephone
numbers) are found by pattern and checked; they always count. Looser
candidates (people's names, national telephone numbers, credentials) are judged
by labelers that know a format, a gazetteer or the words before a candidate,
and may abstain. Expectation maximisation estimates from their agreement how
reliable each labeler is; the resulting chances train a logistic classifier
that decides which candidates become spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartflow.llm.tables import stored

#: Pattern and the text a document must hold for it, by kind. Possessive
#: repeats keep Java's matcher from recursing on long texts, and a mail or IP
#: address starts where its run of characters starts, so no run is read twice.
BASE = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", "[0-9]\\.[0-9]"),
    "card": (r"[0-9](?:[ -]?+[0-9])++", "[0-9][ -]?[0-9]"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "\\+[0-9]"),
}
#: National telephone numbers: North American, French, Spanish (two groupings) and German.
NATIONAL = (
    r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    r"0[1-9](?:[ .-][0-9]{2}){4}",
    r"[6-9][0-9]{2}(?:[ .-][0-9]{3}){2}",
    r"[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}",
    r"\(?0[1-9][0-9]{1,3}\)?[ /-][0-9]{2,8}(?:[ -][0-9]{2,4}){0,3}",
)
LOOSE = {
    "name": (r"(?<![\p{L}])\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++(?![\p{L}])", r"\p{Lu}\p{Ll}++ \p{Lu}"),
    "local_phone": (rf"(?<![0-9+.(-]|\+[0-9]{{1,3}}[ .-])(?:{'|'.join(NATIONAL)})(?![0-9])", r"[0-9]\)?[ ./-][0-9]{2}"),
    "secret": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", r"[A-Za-z0-9_-]{20}"),
}
KINDS = [*BASE, *LOOSE]
#: Common given names; those that follow titles in the documents join them.
GIVEN_NAMES = (
    "Anna Maria Peter John James Mary Robert Patricia Michael Linda David Elizabeth William Barbara Richard Susan Thomas Sarah "
    "Hans Klaus Ursula Wolfgang Monika Jean Pierre Marie Claude Sophie Jacques Carlos Carmen Juan José Luis Lucia Pablo Elena"
).split()
#: Words of titles, places and organisations that look like names.
NOT_NAMES = "License Licence University Street Public General Commons Creative Apache Institute Company City Road North South East West The".split()
#: Titles before a name, and how often a given name must follow one to be learned.
TITLE, TITLED = r"(?i)\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señor|señora)[.]?\s*$", 3
#: Words that announce each kind of candidate.
CUES = {
    "name": r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señor|señora|dear|contact|name|by)[.:]?\s*)$",
    "local_phone": r"(?i)(?:\b(?:tel|phone|telephone|telefon|handy|tél|téléphone|teléfono|móvil|call|fax|mobile|cell|number)\b.{0,12})$",
    "secret": r"(?i)(?:token|key|secret|password|passwd|credential|auth)\w*\s*[=:]?\s*[\"']?$",
}
BEFORE = 32  # characters before a candidate that labelers see
VOTES = ["by_format", "by_gazetteer", "by_context"]


def _matches(kind: str, pattern: str, gate: str) -> Column:
    """Array of (kind, nth, gap, match, before) for one pattern over the column text."""
    pairs = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
    rows = F.transform(
        pairs,
        lambda x, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"), F.right(x["gap"], F.lit(BEFORE)).alias("before")),
    )
    there = F.contains("text", F.lit(gate)) if gate == "@" else F.col("text").rlike(gate)
    return F.when(there, rows).otherwise(F.array().cast("array<struct<kind:int,nth:int,gap:int,match:string,before:string>>"))


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of at most 20 digits has a valid check digit."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(20):
        digit = F.ascii(F.substring(padded, place + 1, 1)) - 48
        total += digit if place % 2 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return total % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Whether a base match passes its kind's check; loose candidates pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    ip = F.array_max(F.transform(F.split(match, r"\."), lambda p: F.when(F.length(F.ltrim(p, F.lit("0"))) > 3, 999).otherwise(F.concat(F.lit("0"), F.right(p, F.lit(3))).cast("int")))) <= 255
    return (
        F.when(kind == KINDS.index("ip"), ip)
        .when(kind == KINDS.index("card"), F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == KINDS.index("phone"), F.length(digits).between(8, 15))
        .when(kind == KINDS.index("local_phone"), F.length(digits).between(9, 12))
        .otherwise(True)
    )


def _votes(kind: Column, match: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote on a loose candidate: 1 personal, -1 not, 0 abstains."""
    words = F.split(match, " ")
    near = F.lit(0)
    is_name, is_phone, is_secret = (kind == KINDS.index(k) for k in LOOSE)
    hexadecimal = match.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$")
    mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    form = (
        F.when(is_name, F.when(F.size(words) > 3, -1).otherwise(0))
        .when(is_phone, F.when(match.rlike(r"^(?:\([0-9]{3}\) |[0-9]{3}([.-]))[0-9]{3}[.-][0-9]{4}$|^\(?0[1-9]"), 1).otherwise(0))
        .when(is_secret, F.when(hexadecimal & mixed, 1).when(~mixed, -1).otherwise(0))
    )
    known = F.when(is_name, F.when(F.arrays_overlap(words, F.array(*map(F.lit, NOT_NAMES))), -1).when(F.element_at(words, 1).isin(GIVEN_NAMES), 1).otherwise(0)).when(
        is_secret, F.when(match.rlike("(?i)^[a-z]+(?:[-_][a-z0-9]+)+$"), -1).otherwise(0)
    )
    for k, cue in CUES.items():
        quiet = -1 if k == "name" else 0  # most capitalised pairs merely open a sentence
        near = F.when(kind == KINDS.index(k), F.when(before.rlike(cue), 1).otherwise(quiet)).otherwise(near)
    return dict(zip(VOTES, (form, F.coalesce(known, F.lit(0)), near)))


def reliabilities(patterns: list[dict], rounds: int = 50) -> dict[tuple, float]:
    """Chance that a candidate is personal data, by (kind, votes).

    ``patterns`` holds each combination of votes with its ``count``, so its
    length is bounded by the number of labelers. Per kind, expectation
    maximisation starts from the labelers' majority and estimates how often
    each casts each vote on personal and on other candidates.
    """
    chances = {}
    for kind in {p["kind"] for p in patterns}:
        rows = [(tuple(p[v] for v in VOTES), p["count"]) for p in patterns if p["kind"] == kind]
        belief = {votes: 0.9 if sum(votes) > 0 else 0.1 for votes, _ in rows}
        for _ in range(rounds):
            total = {y: sum(n * (belief[v] if y else 1 - belief[v]) for v, n in rows) for y in (0, 1)}
            share = total[1] / (total[0] + total[1])
            cast = {}
            for j in range(len(VOTES)):
                for vote in (-1, 0, 1):
                    for y in (0, 1):
                        # A prior holds labelers to better than chance: yes votes favour personal data.
                        prior = 4.0 if vote == (1 if y else -1) else 1.0
                        seen = sum(n * (belief[v] if y else 1 - belief[v]) for v, n in rows if v[j] == vote)
                        cast[j, vote, y] = (seen + prior) / (total[y] + 6.0)
            for votes in belief:
                yes = reduce(lambda a, b: a * b, (cast[j, v, 1] for j, v in enumerate(votes)), max(share, 1e-6))
                no = reduce(lambda a, b: a * b, (cast[j, v, 0] for j, v in enumerate(votes)), max(1 - share, 1e-6))
                belief[votes] = yes / (yes + no)
            # With no vote for it, nothing speaks for a candidate.
            belief = {v: b if max(v) > 0 else min(b, 0.1) for v, b in belief.items()}
        chances |= {(kind, *v): b for v, b in belief.items()}
    return chances


def _classified(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the final classifier's decision in the column personal."""
    features = ["kind", *VOTES, "long", "digits"]
    cells = candidates.groupBy(*features).count().collect()  # at most a few hundred combinations
    if not cells:
        return candidates.withColumn("personal", F.lit(False))
    patterns: dict[tuple, int] = {}
    for c in cells:
        key = (c["kind"], *(c[v] for v in VOTES))
        patterns[key] = patterns.get(key, 0) + c["count"]
    chance = reliabilities([dict(zip(["kind", *VOTES], k), count=n) for k, n in patterns.items()])
    rows = []
    for c in cells:
        p = min(0.99, max(0.01, chance[(c["kind"], *(c[v] for v in VOTES))]))
        at = tuple(c[f] for f in features)
        rows += [(*at, 1.0, float(c["count"]) * p), (*at, 0.0, float(c["count"]) * (1 - p))]
    spark = candidates.sparkSession
    train = spark.createDataFrame(rows, ", ".join(f"{f} int" for f in features) + ", label double, weight double")
    # One indicator for each labeler's vote on each kind: a labeler may be good at one kind only.
    cross = [F.concat_ws("/", "kind", v).alias(f"{v}_") for v in [*VOTES, "long", "digits"]]
    names = [f"{v}_" for v in [*VOTES, "long", "digits"]]
    coded = RFormula(formula="label ~ " + " + ".join(names), handleInvalid="keep").fit(train.select("*", *cross))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(coded.transform(train.select("*", *cross)))
    scored = model.transform(coded.transform(train.where("label = 1").select(*features, "label", *cross)))
    decided = scored.select(*features, (F.element_at(vector_to_array("probability"), 2) >= 0.5).alias("personal"))
    return candidates.join(F.broadcast(decided), features)


def _with_learned_names(candidates: DataFrame) -> DataFrame:
    """``candidates`` whose gazetteer vote also knows the given names that follow titles."""
    learned = candidates.where("titled and by_gazetteer = 0").groupBy("given").count().where(F.col("count") >= TITLED).select("given", F.lit(1).alias("learned"))
    vote = F.when((F.col("by_gazetteer") == 0) & F.col("learned").isNotNull(), 1).otherwise(F.col("by_gazetteer"))
    return candidates.join(learned, "given", "left").withColumn("by_gazetteer", vote)


def personal_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(``keep``, at, spans) for every row of ``docs``, whose columns include at.

    ``spans`` is an array of (kind, start, end), ordered by kind as in KINDS,
    then by start; positions count characters (code points), end exclusive.
    Null and empty texts have no spans.
    """
    rows = docs.select(*keep, "at", F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = [_matches(k, *p).alias(k) for k, p in (BASE | LOOSE).items()]
    lone = F.array(F.struct(F.lit(-1).alias("kind"), F.lit(0).alias("nth"), F.lit(0).alias("gap"), F.lit("").alias("match"), F.lit("").alias("before")))
    rows = rows.select(*keep, "at", F.inline(F.concat(lone, *found))).where("match is not null").repartition("at")
    so_far = Window.partitionBy("at", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    kind, match, before = F.col("kind"), F.col("match"), F.col("before")
    size = F.length(match)
    rows = rows.where(_valid(kind, match)).select(
        *keep, "at", "kind", (F.col("end") - size).alias("start"), "end",
        *(v.cast("int").alias(name) for name, v in _votes(kind, match, before).items()),
        F.when(size < 12, 0).when(size < 32, 1).otherwise(2).alias("long"),
        F.when(match.rlike("[0-9].*[0-9]"), 1).otherwise(0).alias("digits"),
        F.when(kind == KINDS.index("name"), F.substring_index(match, " ", 1)).alias("given"),
        before.rlike(TITLE).alias("titled"),
    )
    rows = stored(rows, "personal-data")
    sure = rows.where(f"kind < {len(BASE)}").select(*keep, "at", "kind", "start", "end")
    loose = _classified(_with_learned_names(rows.where(f"kind >= {len(BASE)}"))).where("personal").select(*keep, "at", "kind", "start", "end")
    span = F.when(F.col("kind") >= 0, F.struct("kind", "start", "end"))
    grouped = sure.unionByName(loose).groupBy("at").agg(*(F.first(c).alias(c) for c in keep), F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    return grouped.withColumn("spans", F.transform("spans", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, as in ``<email>``.

    Overlapping spans become one, named after the first. Other columns stay as
    they are; a null text stays null.
    """
    held = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "personal-data-docs")
    spans = personal_spans(held.select("at", F.col("row")[text].alias("text")), keep=()).where(F.size("spans") > 0)
    # Runs of overlapping spans, then the text between them, copied once.
    order = Window.partitionBy("at").orderBy("start", F.desc("end"))
    flat = spans.select("at", F.inline("spans")).withColumn("before", F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    flat = flat.withColumn("run", F.sum((F.col("start") >= F.col("before")).cast("int")).over(order))
    runs = flat.groupBy("at", "run").agg(F.min_by("kind", F.struct("start", -F.col("end"))).alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.withColumn("from", F.coalesce(F.lag("end").over(Window.partitionBy("at").orderBy("run")), F.lit(0)))
    runs = runs.groupBy("at").agg(F.array_sort(F.collect_list(F.struct("from", "start", "kind"))).alias("runs"), F.max("end").alias("last"))
    joined = held.join(runs, "at", "left").withColumn("letters", F.when(F.col("runs").isNotNull(), F.split(F.col("row")[text], "")))
    parts = F.transform("runs", lambda r: F.concat(F.array_join(F.slice("letters", (r["from"] + 1).cast("int"), (r["start"] - r["from"]).cast("int")), ""), F.lit("<"), r["kind"], F.lit(">")))
    rest = F.array_join(F.slice("letters", (F.col("last") + 1).cast("int"), F.size("letters")), "")
    masked = F.when(F.col("runs").isNull(), F.col("row")[text]).otherwise(F.concat(F.array_join(parts, ""), rest))
    return joined.select(masked.alias("masked"), "row").select(*(F.col("masked").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
