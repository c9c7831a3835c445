"""The corpus operators on small made-up tables, against plain brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from cartflow.llm import decontamination, embeddings, language_model, packing, personal_data, quality, queries, repeats, simhash, toxicity, urls
from cartflow.llm.components import components

DOCS = "doc_id long, text string, mark string"


def made_up_texts(seed=1, n=40):
    """Random words; some texts copy others in part or whole, some are odd."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(n)]
    texts += [texts[0], texts[1] + "\n" + texts[2], texts[3].replace(" ", "\t"), None, "", "  ", "one", "a b " * 400]
    texts.append("a \0 c " + max(texts[:40], key=len))  # NUL is part of a word
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0]], DOCS)  # one row is repeated; the column mark is an extra


def test_components(spark):
    edges = [(1, 2), (2, 3), (5, 4), (9, 9), (7, 8), (8, 1)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {2: 1, 3: 1, 7: 1, 8: 1, 5: 4}


def test_simhash_links_match_brute_force():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flipped = [b ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, k, False).astype(np.uint64)) for b in base[:200] for k in (2, 4)]
    marks = np.unique(np.concatenate([base, np.array(flipped)]))
    near = np.argwhere(np.triu(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3, 1))
    want = set(zip(*(x.tolist() for x in simhash.star_edges(marks[near[:, 0]], marks[near[:, 1]]))))
    a, b = (np.concatenate(x) for x in zip(*simhash.links_within(marks)))
    assert set(zip(*(x.tolist() for x in simhash.star_edges(a, b)))) == want


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert groups[40] == 0 and groups[42] == 3 and groups[44] == groups[45] == 43
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for g in groups.values()})


def test_repeats_match_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = []
    for i, w in rows:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == sorted(want)


def test_contamination_spans(spark, docs):
    texts = made_up_texts()
    items = spark.createDataFrame([(7, texts[5].upper()), (8, "one"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert found[46]["items"] == ["8"] and [tuple(s) for s in found[46]["spans"]] == [(0, 1)]
    assert found[43]["n_words"] == 0 and found[0]["n_hit"] == 0
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and 46 not in {r["doc_id"] for r in kept.collect()}


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "é😀 a.b@c-d.org 1.2.3.4 999.1.1.1, 4111 1111 1111 1111 +1 (555) 123-4567 Mr. John Smith"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "a." * 20_000, "z")], DOCS)
    spans = {r["doc_id"]: [text[s["start"] : s["end"]] for s in r["spans"]] for r in personal_data.personal_spans(docs.withColumn("at", F.col("doc_id"))).collect()}
    assert spans[1][:4] == ["a.b@c-d.org", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 123-4567"] and not spans[2] and not spans[3]
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1]["text"].startswith("é😀 <email> <ip> 999.1.1.1, <card> <phone> Mr. ") and masked[2]["text"] is None and masked[2]["mark"] == "y"


def test_personal_data_learns_names_and_national_numbers(spark):
    # Invented people and numbers.
    texts = [f"we met Mrs. Emily {n} there" for n in ("Stone", "Baker", "Marsh", "Field")] * 5 + ["then Emily Clark left", "then Green Apples fell"]
    texts += ["Telefon: 030 1234567", "tél. 01 23 45 67 89", "teléfono 912 345 678", "call 555-123-4567"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()][20:]
    assert masked == ["then <name> left", "then Green Apples fell", "Telefon: <local_phone>", "tél. <local_phone>", "teléfono <local_phone>", "call <local_phone>"]


def test_packing_fills_sequences_without_gaps(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packing.pack(packing.token_pieces(docs, vocabulary, most=64), capacity=64).toPandas()
    for _, rows in placed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    whole = packing.Encoder(vocabulary)
    for text in ["Don't!!'s 123 É\t<|endoftext|> x", "İstanbul ΑΣ ½", "a\x1fb"]:
        assert np.frombuffer(whole.ids(text), "<u4").tolist() == whole.whole.encode(text, add_special_tokens=False).ids


def test_packing_plan_is_close_to_its_bound():
    rng = np.random.default_rng(5)
    for n, capacity in ((1, 16), (40, 32), (3000, 64)):
        lengths, counts = np.unique(rng.integers(1, capacity + 1, n), return_counts=True)
        histogram = dict(zip(lengths.tolist(), counts.tolist()))
        plan = packing.plan_sequences(histogram, capacity, unit=1)
        held = {}
        for copies, pieces in plan:
            assert sum(pieces) <= capacity
            for length in pieces:
                held[length] = held.get(length, 0) + copies
        demand = np.zeros(capacity + 1, int)
        demand[lengths] = counts
        bound = demand @ np.arange(capacity + 1) / capacity
        assert held == histogram
        assert np.allclose(sum(amount * taken for amount, taken in packing.fractional_cover(demand)), demand)
        assert bound - 1e-6 <= sum(copies for copies, _ in plan) <= 1.02 * bound + 2
    assert packing.plan_sequences({}) == []


def test_packed_pieces_carry_their_tokens(spark, docs):
    whole = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    placed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id = 3"), "").collect()
    assert [len(r["ids"]) for r in placed] == [4 * r["length"] for r in placed]
    assert b"".join(r["ids"] for r in placed)[:-4] == whole.ids(made_up_texts()[3])


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 8)) * 0.05, base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 95 else None) for i, v in enumerate(vectors)] + [(95, None, 1), (96, [0.0] * 8, 1), (97, [float("nan")] * 8, 0)]
    got = {r["vec_id"]: r["n_links"] for r in embeddings.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(95) % 2
    near = (unit @ unit.T >= 0.98) & (same[:, None] == same[None, :])
    assert got == {**{i: int(n) - 1 for i, n in enumerate(near.sum(1))}, 95: 0, 96: 0, 97: 0}


def test_language_model_base_score(docs):
    rows = language_model.language_model_scores(docs, learn="doc_id < 30").collect()
    assert len(rows) == docs.count() and all(r["score"] <= 0 and r["n_known"] <= r["n_tokens"] for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (43, 44, 45)} == {1}


def test_language_model_learns_rare_pairs(spark):
    # Made-up words; each of xa, xb and xc stands in 3 of 6,000 places.
    filler = [(i, " ".join(f"w{(i * 40 + k) % 1999}" for k in range(40))) for i in range(150)]
    rows = [*filler, *((200 + i, "xa xb") for i in range(3)), *((300 + i, "w1 xc") for i in range(3)), (900, "xa xb"), (901, "xa xc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.language_model_scores(docs, learn="doc_id < 900").collect()}
    assert got[900]["score"] > got[901]["score"] + 1 and got[900]["base_score"] == pytest.approx(got[901]["base_score"])


def test_language_model_stores_less_than_a_third_of_the_texts(spark):
    # Made-up words, few of them frequent.
    rng = random.Random(5)
    texts = [" ".join(f"word{int(rng.paretovariate(0.6)) % 50_000}" for _ in range(500)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = lambda: sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("language-model-*/*.parquet"))
    before = stored()
    assert language_model.language_model_scores(docs, learn="doc_id % 7 != 2").count() == 400
    assert 3 * (stored() - before) < sum(map(len, texts))


def test_language_model_scores_frequent_pairs_alike_in_any_lot(spark, monkeypatch):
    # Made-up words; "a b" stands in every text.
    rng = random.Random(6)
    texts = [" ".join(["a b", *(rng.choice("abcdefgh") for _ in range(20))]) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language_model, "BRANCH", 100)
    scores = []
    for least in (1 << 40, 5):
        monkeypatch.setattr(language_model, "OFTEN", least)
        scores.append({r["doc_id"]: r["score"] for r in language_model.language_model_scores(docs, learn="doc_id % 7 != 2").collect()})
    assert scores[0].keys() == scores[1].keys() and scores[1] == pytest.approx(scores[0], rel=1e-6)


def peak_bytes(job):
    """What a job returns, and the most memory it held at once."""
    tracemalloc.start()
    try:
        return job(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_language_model_deals_tokens_in_little_memory(monkeypatch):
    # Made-up words; the first hundred have large restaurants.
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 1000, 1500)).encode() for _ in range(1500)]
    codes = np.unique(np.concatenate([c for c, _ in language_model._tokens(texts)]))
    shared = SimpleNamespace(value=(language_model.Lookup(codes), np.full(len(codes), 9), np.full(100, 3)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), pa.array(texts), pa.array([True] * 1500)], names=["doc_id", "text", "learn"])
    tokens = 1501 * 1500
    size, most = peak_bytes(lambda: sum(sum(len(language_model._unpacked(x[2].as_py(), np.int64)) for x in b.column("packed") if x.is_valid) for b in language_model._deal(shared, 5, 1 << 40, iter([batch]))))
    assert size == tokens and most < 75 * tokens


def test_language_model_sums_scores_in_little_memory():
    rng = np.random.default_rng(8)
    words, tokens, texts = 1000, 1 << 20, 1 << 17
    sizes = np.full(words, tokens // words) + (np.arange(words) < tokens % words)
    lots = [rng.integers(0, texts, tokens) for _ in range(3)]
    one = np.ones(1, np.int64)
    packed = lambda owners: [language_model._packed(x) for x in (0 * one, tokens * one, 5 * words * one, words * one, np.arange(1, words + 1).astype(np.uint64), sizes, np.full(words, 5), sizes, owners)]
    batches = [pa.RecordBatch.from_arrays([pa.array([packed(x)], pa.list_(pa.binary()))], names=["packed"]) for x in lots]
    alone = np.arange(1, words + 1) / words**2
    got, most = peak_bytes(lambda: list(language_model._judge(SimpleNamespace(value=(alone, np.zeros(0))), True, iter(batches))))
    score = np.log10((sizes - 0.7) / (1 + tokens) + (1 + 0.7 * words) / (1 + tokens) * alone)
    want = sum(np.bincount(x, np.repeat(score, sizes), texts) for x in lots)
    sums = np.bincount(np.concatenate([b.column(0) for b in got]), np.concatenate([b.column(1) for b in got]), texts)
    assert sums == pytest.approx(want) and most < 90 * tokens


def test_toxicity_finds_misspelled_terms_and_spares_quotations():
    # An invented lexicon.
    matcher = toxicity.Matcher(toxicity.Lexicon(words={"blockhead": 0.97, "dunce": 0.97}, stems={"grubl": 0.97}, innocent=frozenset({"dance"})))
    score = lambda text: matcher.score(matcher.hits(text))
    assert score("you blokhead") > 0.5 and score("such a dunze") > 0.5 and score("grublination") > 0.5
    assert score("let us dance") < 0.1 and score('she wrote the word "dunce" here') < 0.5 and score("") < 0.1
    assert score("you xlockhead") > 0.5 and score("you lockhead") > 0.5 and score("in other words you are a dunce") > 0.5


def test_toxicity_tells_quotations_from_apostrophes():
    # Made-up sentences around an invented term.
    matcher = toxicity.Matcher(toxicity.Lexicon(words={"dunce": 0.97}))
    quoted = lambda text: [h[3] < 1 for h in matcher.hits(text)]
    for text in ["you're such a dunce, don't come back", "l'ami dunce n'est pas", '"so" dunce "there"', "the dogs' dunce of cats' here", 'a "dunce']:
        assert quoted(text) == [False], text
    for text in ['a "dunce" here', "it's 'dunce', isn't it", "le « dunce » là", "ein „dunce“ da", "ein »dunce« da", "‘you dunce’", "“dunce.”"]:
        assert quoted(text) == [True], text


def test_toxicity_learns_rare_terms(spark):
    # Invented words: one stands in 6 of 400 abusive texts, another in the rest.
    rows = [(i, "you zorgh" if i < 6 else "you grubl", 1) for i in range(400)] + [(i, "a kind word for you", 0) for i in range(400, 4000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "key long, text string, toxic int"))
    assert {"zorgh", "grubl"} <= lexicon.words.keys() and "you" not in lexicon.words


def test_toxicity_finds_misspelled_words_below_a_stem(spark):
    # Invented words with a common stem.
    forms = ["grublon", "grublonly", "grublonity"]
    rows = [(i, f"you {forms[i % 3]}", 1) for i in range(60)] + [(i, "a kind word for you", 0) for i in range(60, 600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "key long, text string, toxic int"))
    matcher = toxicity.Matcher(lexicon)
    assert lexicon.stems and matcher.match("grublonish")[1] == 0 and matcher.match("grablon") == ("grublon", 1)


def test_toxicity_learns_which_words_report_abuse(spark):
    # Invented words; "ubo" stands before the term in clean texts only.
    rows = [(i, f"you zorgh {i}", 1) for i in range(400)] + [(400 + i, "ubo zorgh", 0) for i in range(8)] + [(500 + i, "a kind word", 0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9001, None, None), (9002, "", None)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.withColumnRenamed("doc_id", "key"))
    matcher = toxicity.Matcher(lexicon)
    score = lambda text: matcher.score(matcher.hits(text))
    assert score("ubo zorgh") < 0.5 < score("you zorgh") and score("so zorgh") > 0.5
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, lexicon).collect()}
    assert kept == {r[0] for r in rows if not r[2]} | {9001, 9002}
    assert toxicity.drop_toxic(docs.where("false"), lexicon).count() == 0


def test_quality_learns_a_planted_difference():
    good, bad = (b"the quick brown fox runs home", 1), (b"$$$ %%% ### buy $$$", 0)
    model = quality.train([good, bad] * 40)
    value = lambda text: np.concatenate([model.outputs[b] for _, b in quality.buckets([text])]).mean() + model.bias
    assert value(good[0]) > 0 > value(bad[0])


def test_quality_tells_held_out_documents_apart(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(folder + "/labels.parquet").where("quality is not null")
    rows = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and {r["quality"] for r in rows} == {0, 1}
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows)
    assert all(r["predicted"] == 0 for r in rows if r["quality"] == 0)


def test_url_rules(spark):
    links = ["http://A.example.NET/en/1?x", "http://b.net/x", "no url", None, "http://c.org/fr/", "http://c.org?/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(links)], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judged_urls(pages, {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1][2:] == ("net/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None) and got[4][2] == "org/fr/" and got[5][:3] == ("c.org", "", None)


def test_urls_without_a_rule_are_not_examples_to_allow(spark):
    # Invented links.
    spam = [f"http://{h}.com/win-{i}-free-{i * 7919}" for h in ("bets", "pill") for i in range(60)]
    good = [f"http://news.com/about/us/{'abcdefgh'[i % 8]}" for i in range(60)]
    pages = spark.createDataFrame([(u,) for u in spam + good], "url string")
    got = {r["url"]: r["verdict"] for r in urls.judged_urls(pages, {"bets.com/": "block", "news.com/": "allow"}).collect()}
    assert {got[u] for u in spam} == {"block"} and {got[u] for u in good} == {"allow"}
    got = urls.judged_urls(pages, {"bets.com/": "block"}).where("rule is null").select("verdict").distinct().collect()
    assert [r["verdict"] for r in got] == ["allow"]


def test_empty_tables(docs):
    none = docs.where("false")
    assert simhash.drop_near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
    assert personal_data.mask_personal_data(none).count() == language_model.language_model_scores(none, "true").count() == 0
