"""The corpus operators applied to the tables of a corpus folder.

Each function takes (spark, data_dir) and returns one row per document, page,
vector or piece, with plain columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import decontamination, embeddings, fill_in_middle, language_model, packing, personal_data, quality, repeats, simhash, top_products, toxicity, urls, whitening
from cartflow.llm.tables import hashed_remainder, read_table

#: Labelled documents of this fold are never learned from.
HELD_OUT_FOLDS = 5
#: Most labelled documents that a model learns from.
TOXICITY_LABELS, QUALITY_LABELS = 12_000, 6_000
#: Hosts and paths with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def labelled_documents(spark: SparkSession, data_dir: str, docs: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(key, text, label) of labelled documents outside the held-out fold.

    At most ``max_rows`` labels are used, those with the smallest hash of their
    document's id. They are chosen before any text is read, so of all texts only
    theirs leave the scan.
    """
    labels = read_table(spark, data_dir, "labels").where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (hashed_remainder("doc_id", HELD_OUT_FOLDS) != 0))
    chosen = labels.groupBy("doc_id").agg(F.max(label).alias(label)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("key"), "text", label)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it reaches."""
    found = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, its class and the terms that were hit."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(labelled_documents(spark, data_dir, docs, "toxic", TOXICITY_LABELS))
    scored = docs.select("doc_id", (hashed_remainder("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), toxicity.toxicity("text", lexicon).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.terms").alias("terms"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, those inside benchmark windows, and the items concerned."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), n=10)
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts of the self-defining kinds and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("at"))
    found = personal_data.personal_spans(docs)
    base = list(personal_data.BASE)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary, most=4096, end=1), capacity=4096)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and its class."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.learn_quality(labelled_documents(spark, data_dir, docs, "quality", QUALITY_LABELS))
    scored = docs.select("doc_id", (hashed_remainder("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judged_urls(pages, URL_RULES).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under the language model and a word-count base."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (hashed_remainder("doc_id", 7) == 2).alias("held_out"))
    scored = language_model.language_model_scores(docs, learn="not held_out")
    return scored.withColumn("held_out", hashed_remainder("doc_id", 7) == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links, component and whether it stands for its component."""
    found = embeddings.embedding_links(read_table(spark, data_dir, "embeddings"), least=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), size=13, with_text=False)


def fill_in_middle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and reordered for fill-in-the-middle training, as lengths and digests."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), seed=1)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(fill_in_middle.restored_text("output", "form")).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight directions of most variance, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whitening.whole_numbers("embedding", scale=1024, offset=100_000).alias("vector"))
    return whitening.whitened(vectors, components=8)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whitening.whole_numbers("embedding", scale=64).alias("vector"))
    return top_products.top_products(vectors, "vec_id % 20 = 0", k=20)
