"""Quality classification with learned word and character n-gram vectors.

Every word and every character n-gram of a text is hashed to a vector; their
average goes through a softmax. Vectors and output layer are trained together
by stochastic gradient descent in numpy. For two classes the output is linear
in the average, so a trained model is one number for each hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.hashing import range_hashes, word_spans
from cartflow.llm.tables import utf8

BITS = 17
GRAMS = (3, 4, 5)
#: Texts are hashed in slices of about this many bytes, cut at white space.
SLICE = 1 << 20
#: Single examples that training goes through, however few there are.
STEPS = 24_000
#: Bucket that stands for a word equal to the one before it.
AGAIN = 0


@dataclass(frozen=True)
class QualityModel:
    """The trained output for each bucket, and the bias."""

    outputs: np.ndarray
    bias: float


def buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of all features of ``texts``, in slices of bounded size."""
    held, size = [], 0
    for i, text in enumerate(texts):
        while text:
            cut = len(text)
            if cut > SLICE:
                cut = max(text.rfind(b" ", 0, SLICE), text.rfind(b"\n", 0, SLICE)) + 1 or SLICE
            held.append((i, text[:cut]))
            size += cut
            text = text[cut:]
            if size >= SLICE:
                yield _hashed(held)
                held, size = [], 0
    if held:
        yield _hashed(held)


def _hashed(parts: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    pad = max(GRAMS)
    text = np.frombuffer(b"".join(p + b"\0" * pad for _, p in parts), np.uint8)
    owner = np.repeat(np.array([i for i, _ in parts]), [len(p) + pad for _, p in parts])
    starts, ends = word_spans(text, padded=True)
    words = range_hashes(text, starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[starts[1:]] == owner[starts[:-1]])) + 1
    shift = np.uint32(32 - BITS)
    where = np.flatnonzero(text[: len(text) - pad] != 0)
    found = [(words >> np.uint64(64 - BITS)).astype(np.int32), np.full(len(again), AGAIN, np.int32)]
    owners = [owner[starts], owner[starts[again]]]
    code = np.zeros(len(text) - pad, np.uint32)
    for n in range(max(GRAMS)):
        code = code * np.uint32(0x01000193) + text[n : len(text) - pad + n] + np.uint32(1)
        if n + 1 in GRAMS:
            spread = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append((spread >> shift).astype(np.int32)[where])
            owners.append(owner[where])
    return np.concatenate(owners), np.concatenate(found)


def train(rows: list[tuple[bytes, int]], size: int = 8, steps: int = STEPS, rate: float = 8.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over (text, label) rows, in whole passes of ``steps`` steps or more in all."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros(size, np.float32), 0.0
    examples = []
    for text, label in rows:
        seen = np.concatenate([b for _, b in buckets([text])] or [np.zeros(0, np.int32)])
        if len(seen):
            bucket, count = np.unique(seen, return_counts=True)
            examples.append((bucket, (count / len(seen)).astype(np.float32), label))
    passes = -(-steps // max(1, len(examples)))
    steps, step = max(1, passes * len(examples)), 0
    for _ in range(passes if examples else 0):
        for i in rng.permutation(len(examples)):
            bucket, share, label = examples[i]
            pace = rate * (1 - step / steps)
            step += 1
            rows_ = vectors[bucket]
            mean = share @ rows_
            # The softmax of two classes depends on the difference of their outputs only.
            error = label - 1 / (1 + np.exp(-np.clip(mean @ output + bias, -30, 30)))
            change = pace * error
            vectors[bucket] = rows_ + change * share[:, None] * output
            output = output + np.float32(0.05 * change) * mean
            bias += 0.01 * change
    return QualityModel((vectors @ output).astype(np.float32), float(bias))


def learn_quality(labelled: DataFrame, label: str = "quality", max_rows: int = 6_000) -> QualityModel:
    """Train on rows (key, text, label); labels are 0 or 1, rows without one are left out.

    At most ``max_rows`` rows are used, those with the smallest hash of their
    key; one task trains on them. Without rows every text scores one half.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("label"), utf8("text").alias("text"), F.xxhash64("key").alias("at"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t, int(y > 0)) for b in batches for y, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        model = train(rows)
        yield pa.RecordBatch.from_arrays([pa.array([model.outputs.tobytes()], pa.binary()), pa.array([model.bias])], names=["outputs", "bias"])

    found = rows.orderBy("at").limit(max_rows).select("label", "text").coalesce(1).mapInArrow(fit, "outputs binary, bias double").collect()
    return QualityModel(np.frombuffer(found[0]["outputs"], np.float32), found[0]["bias"]) if found else QualityModel(np.zeros(1 << BITS, np.float32), 0.0)


def quality(text: str, model: QualityModel) -> Column:
    """Chance (0 to 1) that a text, read whole, is of good quality.

    Null and empty texts have no features and score by the bias alone.
    """

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, bucket in buckets(texts):
            total += np.bincount(owner, model.outputs[bucket], len(texts))
            count += np.bincount(owner, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -30, 30))))

    return judge(utf8(text))
