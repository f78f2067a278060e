"""Text quality scores from learned subword embeddings.

A document is the average of the learned vectors of its words and character
n-grams, hashed into a fixed number of buckets; a softmax layer turns it into
class probabilities. Both are trained together by stochastic gradient descent on
a bounded sample of labelled documents. Since everything after the average is
linear, scoring needs a single learned weight per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.common import read_table, texts_of

BUCKET_BITS = 16
NGRAM_BYTES = (3, 4)
DIMENSIONS = 8
# Labelled documents to learn from, per class. More are not read; fewer are all used.
SAMPLE_PER_CLASS = 3000
EPOCHS = 6
LEARNING_RATE = 0.5
SLICE_BYTES = 1 << 20


def features(text: str) -> Iterator[np.ndarray]:
    """The buckets of all words and character n-grams of ``text``, repeats included.

    Case, punctuation and symbols count, for they tell prose from debris.
    """
    data = text.encode()
    yield np.array([crc32(w) & ((1 << BUCKET_BITS) - 1) for w in data.split()], np.int64)
    for at in range(0, len(data), SLICE_BYTES):
        piece = np.frombuffer(data[at:at + SLICE_BYTES + max(NGRAM_BYTES) - 1], np.uint8)
        for n in NGRAM_BYTES:
            grams = min(SLICE_BYTES, len(piece) - n + 1)
            if grams > 0:
                yield _gram_buckets(piece, n, grams)


def feature_counts(text: str) -> np.ndarray:
    """How often each bucket occurs in ``text``."""
    return sum(np.bincount(b, minlength=1 << BUCKET_BITS) for b in features(text))


def _gram_buckets(data: np.ndarray, n: int, grams: int) -> np.ndarray:
    code = np.full(grams, n, np.uint32)
    for i in range(n):
        code *= np.uint32(0x01000193)
        code ^= data[i:i + grams]
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Log-odds weight of each bucket, and of every document."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of label 1; a text without words or n-grams gets the share of label 1."""
        total, n = 0.0, 0
        for buckets in features(text):
            total, n = total + float(self.weights[buckets].sum()), n + len(buckets)
        odds = self.bias + total / max(1, n)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], share: float,
        seed: int = 0) -> QualityModel:
    """Learn from (buckets, their counts, label) of each sample; ``share`` of all labels are 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = EPOCHS * max(1, len(samples)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            buckets, counts, label = samples[i]
            rate, step = LEARNING_RATE * (1 - step / steps), step + 1
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            hidden = shares @ vectors[buckets]
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            # Shares are small: their vectors take steps scaled up by the number of features.
            step_back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            vectors[buckets] -= rate * len(buckets) ** 0.5 * shares[:, None] * step_back
    positive = sum(label for *_, label in samples)
    sampled = (positive + 1) / (len(samples) + 2)
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64),
                        float(bias[1] - bias[0] + prior))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` 0 or 1; null labels are left out, and of
    several labels the lower one counts. The driver receives bucket counts, whose size
    does not depend on the length of a text. Without labels every score is one half.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label"))
    totals = dict(marked.groupBy("label").count().collect())
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    chosen = [marked.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for k in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for text in batch.column(1).to_pylist():
                found = feature_counts(text)
                buckets.append(np.flatnonzero(found).astype(np.int32))
                counts.append(found[buckets[-1]].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
                 batch.column(2), batch.column(0)], ["buckets", "counts", "label", "doc_id"])

    sample = texts_of(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").mapInArrow(
        run, "buckets array<int>, counts array<int>, label int, doc_id long")
    rows = sample.toArrow().sort_by("doc_id")
    return fit([(np.array(b, np.int64), np.array(c), y) for b, c, y in zip(
        *(rows[name].to_numpy() for name in ("buckets", "counts", "label")))], share)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a whole text deserves label 1.

    A null text counts as empty. Repeated rows are scored each; nothing but the text
    enters the score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document's label is kept from learning: a third of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn_from_folder(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    return learn(docs, read_table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of a folder of tables, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    return score(docs, learn_from_folder(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(t or "") >= 0.5 for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
