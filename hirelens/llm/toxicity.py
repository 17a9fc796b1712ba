"""Toxicity scores of texts: logistic regression on hashed word n-grams, trained by FTRL-proximal.

Features are the distinct words, pairs of neighbours and pairs with one word between them, hashed into
a fixed table. FTRL-proximal keeps a learning rate per coordinate and, through its L1 term, leaves most
weights at exactly zero, so the trained model is a short list that every task can hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read
from .words import chunks, mixed, word_hashes

FEATURE_BITS = 22
# The classifier is fitted on at most this many labelled texts, chosen by a hash of their ids.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Model:
    """The bias, and the features that have a weight."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Training:
    rate: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    epochs: int = 6
    repeats: int = 5  # how often an epoch shows each document of label 1, of which there are fewer
    least_texts: int = 3  # features shown less often can't gather enough evidence and are left out


def _features(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, those of all texts and the text of each. Single words have half the
    table to themselves, since pairs are many more."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    half = FEATURE_BITS - 1
    yield (words >> np.uint64(64 - half)).astype(np.int64), text
    for gap, key in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        pairs = mixed(words[:-gap] * np.uint64(key) + words[gap:]) if len(words) > gap else words[:0]
        inside = text[:-gap] == text[gap:] if len(words) > gap else np.empty(0, bool)
        yield ((pairs >> np.uint64(64 - half)).astype(np.int64) + (1 << half))[inside], text[:len(pairs)][inside]


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in chunks(batch["text"]):
            kinds = list(_features(*word_hashes(data, offsets)))
            pairs = np.unique(np.concatenate([text << FEATURE_BITS | feature for feature, text in kinds]))
            cuts = np.searchsorted(pairs, np.arange(hi - lo + 1) << FEATURE_BITS)
            values = (pairs & ((1 << FEATURE_BITS) - 1)).astype("<u4")
            rows = [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["toxic"].slice(lo, hi - lo), pa.array(rows, pa.binary())],
                                             ["toxic", "features"])


def fit(rows: list[np.ndarray], labels: list[int], training: Training = Training()) -> Model:
    """FTRL-proximal over the lists of distinct features, in an order that follows from the one given."""
    texts = np.zeros(1 << FEATURE_BITS, np.int32)
    times = np.where(np.array(labels) == 1, training.repeats, 1)
    for row, shown in zip(rows, times):
        texts[row] += shown
    order = np.random.default_rng(0).permutation(np.repeat(np.arange(len(rows)), times)).tolist()
    used = np.flatnonzero(texts >= training.least_texts)
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    size = len(used) + 1
    bias = np.array([size - 1], np.int32)
    rows = [np.append(at[at >= 0], bias) for at in (place[row] for row in rows)]
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == size - 1, 0.0, training.l1)
        pull = z[at]
        return np.where(np.abs(pull) <= shrink, 0.0, (np.sign(pull) * shrink - pull)
                        / ((training.beta + np.sqrt(n[at])) / training.rate + training.l2))

    for _ in range(training.epochs):
        for i in order:
            at, label = rows[i], labels[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squares = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / training.rate * w
            n[at] = squares
    found = np.flatnonzero(np.abs(z[:-1]) > training.l1)
    return Model(float(weights(bias)[0]), used[found], weights(found))


def train(labelled: DataFrame, training: Training = Training()) -> Model:
    """Fit a model on all rows of ``labelled`` (text, toxic 0 or 1), which the caller keeps bounded.

    Features are made where the texts are; one task fits the model. Without rows, or with one kind of
    label only, the model has no features and its bias is what the labels say.
    """
    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch["toxic"].to_pylist(), batch["features"].to_pylist())]
        # A fixed order that doesn't depend on how the rows arrived.
        rows.sort(key=lambda row: (hashlib.blake2b(row[1], digest_size=8).digest(), row[0]))
        model = fit([np.frombuffer(x, "<u4") for _, x in rows], [label for label, _ in rows], training)
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.features.tolist()], pa.list_(pa.int64())),
                                          pa.array([model.weights.tolist()], pa.list_(pa.float64()))],
                                         ["bias", "features", "weights"])

    features = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(_feature_rows, "toxic int, features binary")
    row = (features.repartition(1)
           .mapInArrow(fitted, "bias double, features array<bigint>, weights array<double>").first())
    if row is None:
        return Model(0.0, np.empty(0, np.int64), np.empty(0))
    return Model(row.bias, np.array(row.features, np.int64), np.array(row.weights))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of the label for each text."""
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[model.features] = model.weights
    scores = np.full(len(texts), model.bias)
    for lo, hi, data, offsets in chunks(texts):
        for features, text in _features(*word_hashes(data, offsets)):
            hits = np.flatnonzero(table[features])
            pairs = np.unique(text[hits] << FEATURE_BITS | features[hits])
            scores[lo:hi] += np.bincount(pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)], hi - lo)
    return 1 / (1 + np.exp(-np.clip(scores, -700, 700)))


def with_score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the score of each whole ``text`` as a further, last column.

    Null and empty texts get the score of a text without words. All rows and columns stay as they are;
    a column of the name ``column`` is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score_texts(model, batch["text"]))], [*names, column])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """text and toxic of up to ``limit`` labelled documents outside the held-out fifth.

    Labels that are null or neither 0 nor 1 are left out, as are ids without a document. A document
    with several labels comes once for each.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out():
    """Whether a document is kept away from training: a fixed fifth of all ids; null ids are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labels outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = train(training_rows(docs, read(spark, folder, "labels")))
    return (with_score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
