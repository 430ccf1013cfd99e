"""Toxic texts by logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are the distinct words, word pairs and pairs that skip one word of a
text, each hashed to 64 bits.  Training gives every coordinate its own learning
rate and drives uninformative ones to exactly zero, so the model that goes to
the executors holds only the few n-grams that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.llm import words
from fleetlane.llm.corpus import labelled_sample, map_texts

# Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.7

_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of chunks of texts: ``(first text, text of each, hash of each)``."""
    data, offsets = words.text_bytes(texts)
    for a, b in words.chunks(offsets):
        part = words.lower_latin(data[offsets[a] : offsets[b]])
        found = words.split(part, offsets[a : b + 1] - offsets[a], _INSIDE)
        h, at = words.hashes(part, found), found.text
        pair = at[1:] == at[:-1]
        skip = at[2:] == at[:-2]
        grams = [h, words.mix(h[:-1] * _PAIR + h[1:])[pair], words.mix(h[:-2] * _SKIP + h[2:])[skip]]
        yield a, np.concatenate([at, at[1:][pair], at[2:][skip]]), np.concatenate(grams)


@dataclass(frozen=True)
class Model:
    """Weights other than zero, sorted by the hash of their n-gram."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        # one look at a small table rules out nearly every n-gram
        maybe = np.zeros(1 << 20, bool)
        maybe[self.keys >> np.uint64(44)] = True
        for first, at, grams in features(texts):
            kept = maybe[grams >> np.uint64(44)]
            at, grams = at[kept], grams[kept]
            i = np.minimum(np.searchsorted(self.keys, grams), max(len(self.keys) - 1, 0))
            hit = self.keys[i] == grams if len(self.keys) else np.zeros(len(grams), bool)
            seen = np.unique(np.stack([at[hit], i[hit]]), axis=1)
            np.add.at(total, first + seen[0], self.weights[seen[1]])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, *, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 1.5, l2: float = 0.1, passes: int = 3, seed: int = 7) -> Model:
    """Train on ``rows`` (the distinct feature hashes of each text) by FTRL-proximal.

    Each text updates, for each of its features, the sum of adjusted gradients
    ``z`` and of squared gradients ``n``; a weight is zero while ``|z| <= l1``.
    """
    if not rows:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    # there are millions of features, so they are sorted in place and looked up text by text
    keys = np.concatenate(rows)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    index = [np.searchsorted(keys, r).astype(np.int32) for r in rows]
    z, n = np.zeros(len(keys)), np.zeros(len(keys))
    bias_z = bias_n = 0.0

    def weight(z, n, l1):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for r in order.permutation(len(rows)):
            i = index[r]
            w, bias = weight(z[i], n[i], l1), float(weight(bias_z, bias_n, 0))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[r]
            grown = np.sqrt(n[i] + g * g)
            z[i] += g - (grown - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    kept = np.flatnonzero((z > l1) | (z < -l1))
    return Model(keys[kept], weight(z[kept], n[kept], l1), float(weight(bias_z, bias_n, 0)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on at most ``per_class`` toxic and as many clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null labels are skipped).
    ``usable`` restricts the documents to learn from, as a condition on
    ``doc_id``.  The sample goes by a hash of the doc_id, so it is the same in
    every run and does not depend on how the tables are stored.
    """
    sample = labelled_sample(labels, "toxic", per_class, usable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, at, grams in features(batch.column(0)):
                at, grams = np.unique(np.stack([at.astype(np.uint64), grams]), axis=1)
                last = int(at[-1]) + 1 if len(at) else 0
                ends = np.searchsorted(at, np.arange(last + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1)[first : first + last]], ["grams", "toxic"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("label").alias("toxic"))
    rows = texts.mapInArrow(run, "grams array<long>, toxic int").toArrow()
    grams = [x.values.to_numpy().view(np.uint64) for x in rows.column("grams")]
    order = sorted(range(len(grams)), key=lambda i: (len(grams[i]), grams[i][:4].tolist()))
    toxic = rows.column("toxic").to_numpy().astype(float)
    return fit([grams[i] for i in order], toxic[order])


def score_documents(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, score, predicted``; predicted is 1 from ``threshold`` on.

    Null and empty texts get the score of a text without features, which is low.
    """
    scored = map_texts(docs, lambda texts: [pa.array(model.scores(texts))], "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Null and empty texts have nothing toxic and stay; repeated rows are judged alike.
    """
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text).cast(pa.string())) < threshold))

    return docs.mapInArrow(run, docs.schema)
