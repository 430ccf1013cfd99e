"""Good and bad lines by a linear-chain conditional random field.

Every line is described by what it and its neighbours look like: symbols,
capitals, repeated words, length, copies within the text.  Forward-backward
passes give the probability that a line is good, and a document's quality is
the mean of its lines' probabilities, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.llm import words
from fleetlane.llm.corpus import labelled_sample, map_texts

# Labelled documents of each class that training reads at most, and the most
# lines that one of them may have.
SAMPLE_PER_CLASS = 2000
TRAINING_LINES = 1000
THRESHOLD = 0.7

_BREAK = np.arange(256) != 10
_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CLASSES = [
    np.isin(np.arange(256), list(b"#*$%&|<>~^_=+{}[]\\/@")),
    np.isin(np.arange(256), list(b"!?")),
    np.isin(np.arange(256), list(b".,;:'\"()-")),
    np.isin(np.arange(256), list(b"0123456789")),
]
_FEATURES = len(_CLASSES) + 8


@dataclass
class Lines:
    """Lines with a word, in order: their text, number within it, length in bytes and features."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    x: np.ndarray


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Describe every line of the texts whose joined bytes are ``data``."""
    found = words.split(data, offsets, _WORD)
    rows = words.split(data, offsets, _BREAK)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    at = np.searchsorted(rows.start, found.start, "right") - 1
    n = np.bincount(at, minlength=len(rows.start))
    low = words.lower_latin(data)
    h = words.hashes(low, found)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[rows.start + rows.length] - total[rows.start]

    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (at[1:] == at[:-1])
    order = np.lexsort((h, at))
    seen = np.zeros(len(h), bool)
    seen[order[1:]] = (h[order[1:]] == h[order[:-1]]) & (at[order[1:]] == at[order[:-1]])
    mixed = np.zeros(len(rows.start), np.uint64)  # one hash per line, to find its copies
    np.add.at(mixed, at, words.mix(h + np.arange(len(h), dtype=np.uint64)
                                   - np.searchsorted(at, at).astype(np.uint64)))
    order = np.lexsort((mixed, rows.text))
    copy = np.zeros(len(rows.start), bool)
    copy[order[1:]] = (mixed[order[1:]] == mixed[order[:-1]]) & (rows.text[order[1:]] == rows.text[order[:-1]])

    size, some = np.maximum(rows.length, 1), np.maximum(n, 1)
    last = data[np.minimum(rows.start + rows.length - 1, max(len(data) - 1, 0))] if len(rows.start) else rows.start
    x = np.stack([
        *[np.sqrt(count(c[data]) / size) for c in _CLASSES],
        np.sqrt(count(low != data) / size),
        np.sqrt(np.bincount(at, again, len(n)) / some),
        np.sqrt(np.bincount(at, seen, len(n)) / some),
        np.minimum(rows.length / some / 20, 2),
        np.log1p(rows.length) / 8,
        np.isin(last, list(b".!?:\"")),
        copy,
        np.ones(len(n)),
    ], axis=1).astype(np.float32)
    kept = n > 0
    number = breaks[rows.start] - breaks[offsets[rows.text]]
    return Lines(rows.text[kept], number[kept], rows.length[kept], x[kept])


def beside(x: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Features of each line, the one before it and the one after it in the same text."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = x[:-1] * same, x[1:] * same
    return np.concatenate([x, before, after], axis=1)


@dataclass(frozen=True)
class Model:
    """Weights of a line's features, and ``pair[a, b]`` for a label ``a`` followed by ``b``."""

    weights: np.ndarray
    pair: np.ndarray

    def marginals(self, x: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected label pairs of all texts.

        Two labels need one number per message, the log odds, and all texts
        take a step at the same time.
        """
        odds = x @ self.weights
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else text
        size = np.diff(np.append(first, len(text)))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        live = np.searchsorted(-size, -np.arange(1, int(size.max(initial=0)) + 1), "right")
        fore, back, p = odds.copy(), np.zeros(len(odds)), self.pair
        for k in range(1, len(live)):
            i = first[: live[k]] + k
            m = fore[i - 1]
            fore[i] += np.logaddexp(p[0, 1], m + p[1, 1]) - np.logaddexp(p[0, 0], m + p[1, 0])
        for k in range(len(live) - 1, 0, -1):
            i = first[: live[k]] + k
            m = odds[i] + back[i]
            back[i - 1] = np.logaddexp(p[1, 0], m + p[1, 1]) - np.logaddexp(p[0, 0], m + p[0, 1])
        inner = np.flatnonzero(text[1:] == text[:-1])
        m, after = fore[inner], odds[inner + 1] + back[inner + 1]
        joint = np.stack([p[a, b] + a * m + b * after for a in (0, 1) for b in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0, initial=-1e9))
        pairs = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        return 1 / (1 + np.exp(-np.clip(fore + back, -30, 30))), pairs

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Quality of each text, and the numbers of its bad lines, from zero."""
        data, offsets = words.text_bytes(texts)
        quality, bad = np.zeros(len(texts)), []
        for a, b in words.chunks(offsets):
            found = lines_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            good, _ = self.marginals(beside(found.x, found.text), found.text)
            total = np.bincount(found.text, found.length, b - a)
            quality[a:b] = np.bincount(found.text, found.length * good, b - a) / np.maximum(total, 1)
            worse = good < 0.5
            bad += np.split(found.number[worse], np.searchsorted(found.text[worse], np.arange(1, b - a)))
        return np.clip(quality, 0, 1), bad


def fit(x: np.ndarray, text: np.ndarray, good: np.ndarray, *, steps: int = 150, rate: float = 0.15,
        l2: float = 1e-3, pair_l2: float = 3e-2) -> Model:
    """Maximise the likelihood of the lines' labels by gradient steps with per-weight rates (Adam)."""
    x = beside(x, text)
    theta = np.zeros(x.shape[1] + 4)
    inner = text[1:] == text[:-1] if len(text) else np.zeros(0, bool)
    seen = np.bincount(2 * good[:-1][inner].astype(int) + good[1:][inner].astype(int), minlength=4)
    decay = np.append(np.full(x.shape[1], l2), np.full(4, pair_l2))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1 if len(text) else 1):
        p, pairs = Model(theta[:-4], theta[-4:].reshape(2, 2)).marginals(x, text)
        g = np.append(x.T @ (good - p), seen - pairs.ravel()) / len(text) - decay * theta
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        theta = theta + rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return Model(theta[:-4], theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on a bounded sample of labelled documents; every line takes its document's label.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; null labels are skipped).
    ``usable`` restricts the documents to learn from, as a condition on ``doc_id``.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        data, offsets = words.text_bytes(texts)
        out = []
        for a, b in words.chunks(offsets):
            found = lines_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            out += [x.ravel() if len(x) <= TRAINING_LINES else x[:0].ravel()
                    for x in np.split(found.x, np.searchsorted(found.text, np.arange(1, b - a)))]
        return [pa.array(out, pa.list_(pa.float32()))]

    sample = labelled_sample(labels, "quality", per_class, usable)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = map_texts(texts.select((F.col("doc_id") * 2 + F.col("label")).alias("key"), "text"), run,
                     "x array<float>", keep="key long").toArrow().sort_by("key")
    x = [v.values.to_numpy().reshape(-1, _FEATURES) for v in rows.column("x").combine_chunks()] if len(rows) else []
    if not x:
        return Model(np.zeros(3 * _FEATURES), np.zeros((2, 2)))
    size = [len(v) for v in x]
    return fit(np.concatenate(x), np.repeat(np.arange(len(x)), size), np.repeat(rows.column("key").to_numpy() % 2, size))


def score_documents(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, score, bad_lines, predicted``.

    ``bad_lines`` has the numbers of the lines judged bad, from zero.
    ``predicted`` is 1 from ``threshold`` on.  A text without a word (null and
    empty ones too) has no good line and scores zero.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        quality, bad = model.judge(texts)
        return [pa.array(quality), pa.array(bad, pa.list_(pa.int32()))]

    scored = map_texts(docs, run, "score double, bad_lines array<int>")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
