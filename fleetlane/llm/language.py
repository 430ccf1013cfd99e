"""Language of a text by interpolated Kneser-Ney character models.

Sequences of up to four letters are counted over the whole corpus, one model
per language.  All models share sorted arrays of packed letter sequences, so
one search per letter answers for every language.  The language whose model
needs the fewest bits per letter wins; texts that need far more than a
language's own texts do are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.llm import words
from fleetlane.llm.corpus import map_texts

ORDER = 4
# Cells (letter sequences x languages) of the shared table: 4 bytes each.
MAX_CELLS = 1 << 23
# Share of its own texts that a language's limit accepts.
ACCEPTED = 0.995
UNKNOWN = "und"
_SPACE = 32
_SHARPNESS = 10.0


def _letter_table() -> np.ndarray:
    """Lower-case letter of every character of the basic plane; anything else is a space."""
    table = np.full(1 << 16, _SPACE, np.uint64)
    for c in range(1 << 16):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


_letters: np.ndarray | None = None


def sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Packed letter sequences, one per letter: ``(first text, end, text of each, sequence)``.

    Runs of anything but letters count as one space; a text begins and ends
    with a space.  A sequence holds the letter in its low 16 bits and those
    before it above.  Letters outside the basic plane are folded into it.
    """
    global _letters
    if _letters is None:
        _letters = _letter_table()
    data, offsets = words.text_bytes(texts)
    for a, b in words.chunks(offsets):
        at, size = offsets[a : b + 1] - offsets[a], b - a
        part = data[offsets[a] : offsets[b]]
        # characters before each byte offset, so that texts can be told apart after decoding
        before = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[at]
        code = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        letter = _letters[np.minimum(code, 0xFFFF)]
        high = np.flatnonzero(code > 0xFFFF)
        if len(high):
            some, at = np.unique(code[high], return_inverse=True)
            letter[high] = np.array([0xE000 + c % 0x1000 if chr(c).isalpha() else _SPACE for c in some.tolist()], np.uint64)[at]
        text = np.repeat(np.arange(size), np.diff(before))
        some = np.flatnonzero((letter != _SPACE) | np.append(letter[1:] != _SPACE, False))
        letter, text = letter[some], text[some]
        # a space between texts keeps one from being the context of the next
        ends = np.searchsorted(text, np.arange(size), "right")
        letter = np.insert(letter, np.repeat(ends, ORDER), _SPACE)
        text = np.insert(text, np.repeat(ends, ORDER), np.repeat(np.arange(size), ORDER))
        packed = letter.copy()
        for k in range(1, ORDER):
            packed[k:] |= letter[:-k] << np.uint64(16 * k)
            packed[:k] |= np.uint64(_SPACE << 16 * k) if k == 1 else np.uint64(0)
        if len(packed) >= ORDER:  # the first text starts after spaces like any other
            head = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint64), letter[: ORDER - 1]])
            for i in range(ORDER - 1):
                packed[i] = sum(int(head[i + ORDER - 1 - k]) << 16 * k for k in range(ORDER))
        real = (letter != _SPACE) | np.concatenate([[False], letter[:-1] != _SPACE])
        yield a, b, text[real], packed[real]


def counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each packed sequence occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang = coded.indices.to_numpy()
            for a, b, text, gram in sequences(batch.column(1)):
                of = lang[a:b][text]
                for k in np.unique(lang[a:b]):
                    keys, n = np.unique(gram[of == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([coded.dictionary[int(k)].as_py()] * len(keys), pa.string()),
                         pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """Log probabilities of letters after up to three others, for every language.

    ``grams[k]`` and ``contexts[k]`` are sorted; ``seen[k]`` and ``backoff[k]``
    have a row for each of them and a column for each language.
    """

    languages: list[str]
    grams: list[np.ndarray]
    seen: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    limits: np.ndarray

    def logs(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each sequence's last letter: the longest known sequence decides."""
        if not order:
            return np.full((len(gram), len(self.languages)), self.unseen, np.float32)
        keys = self.grams[order - 1]
        i = np.minimum(np.searchsorted(keys, gram), max(len(keys) - 1, 0))
        hit = keys[i] == gram if len(keys) else np.zeros(len(gram), bool)
        out = np.empty((len(gram), len(self.languages)), np.float32)
        out[hit] = self.seen[order - 1][i[hit]]
        rest = gram[~hit]
        if len(rest):
            context, keys = rest >> np.uint64(16), self.contexts[order - 1]
            i = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            lower = self.logs(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            out[~hit] = lower + np.where((keys[i] == context)[:, None], self.backoff[order - 1][i], 0)
        return out

    def entropy(self, texts: pa.Array) -> np.ndarray:
        """Nats per letter of each text under each language; NaN for a text without a letter."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for a, b, text, gram in sequences(texts):
            for i in range(0, len(gram), 1 << 20):
                at, logs = text[i : i + (1 << 20)], self.logs(gram[i : i + (1 << 20)])
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                total[a + at[first]] -= np.add.reduceat(logs, first, axis=0, dtype=float)
            n[a:b] += np.bincount(text, minlength=b - a)
        return total / np.where(n > 0, n, np.nan)[:, None]


def build(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Model:
    """Interpolated Kneser-Ney estimates from the counts of whole sequences.

    The longest sequences use their counts; shorter ones use the number of
    different letters seen before them.  Each order gives a discount of every
    count to the next shorter one.
    """
    wide, levels = len(languages), []
    for order in range(ORDER, 0, -1):
        levels.append((lang, gram, n.astype(float)))
        mask = np.uint64((1 << 16 * (order - 1)) - 1)
        pair, n = np.unique(np.stack([lang.astype(np.uint64), gram & mask]), axis=1, return_counts=True)
        lang, gram = pair[0].astype(int), pair[1]
    unseen = -np.log(max(len(np.unique(levels[-1][1])), 1) + 1.0)
    model = Model(languages, [], [], [], [], unseen, np.full(wide, np.inf))
    for order, (lang, gram, n) in enumerate(reversed(levels), 1):
        ones, twos = (np.bincount(lang, n == k, wide) for k in (1, 2))
        cut = np.clip(np.where(ones > 0, ones / np.maximum(ones + 2 * twos, 1), 0.5), 0.1, 0.9)[lang]
        keys, at = np.unique(gram, return_inverse=True)
        contexts, of = np.unique(gram >> np.uint64(16), return_inverse=True)
        total, spare = np.zeros((len(contexts), wide)), np.zeros((len(contexts), wide))
        np.add.at(total, (of, lang), n)
        np.add.at(spare, (of, lang), cut)
        backoff = np.where(total > 0, spare / np.maximum(total, 1), 1.0)
        lower = np.exp(model.logs(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        own = np.searchsorted(contexts, keys >> np.uint64(16))
        seen = backoff[own] * lower
        np.add.at(seen, (at, lang), (n - cut) / total[of, lang])
        model.grams.append(keys)
        model.seen.append(np.log(seen).astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append(np.log(backoff).astype(np.float32))
    return model


def train(docs: DataFrame, max_cells: int = MAX_CELLS) -> Model:
    """Count all ``docs`` (``doc_id, text, lang``; rows without a language are skipped) and build the models.

    Of each language, sequences rarer than a fixed share of its letters are
    left to the shorter ones.  There can't be more of the others than the
    inverse of that share, which bounds the tables at ``max_cells`` cells
    however large the corpus is.
    """
    spark = docs.sparkSession
    found = counts(docs).checkpoint()
    sums = found.groupBy("lang").agg(F.sum("n").alias("total")).orderBy("lang").collect()
    languages = [r.lang for r in sums]
    if not languages:
        return Model([], [], [], [], [], 0.0, np.zeros(0))
    per_language = max_cells // len(languages) ** 2
    least = spark.createDataFrame([(r.lang, r.total / per_language) for r in sums], "lang string, least double")
    kept = found.join(F.broadcast(least), "lang").where("n >= least").select("lang", "gram", "n").toArrow()
    code = {name: i for i, name in enumerate(languages)}
    lang = np.array([code[x] for x in kept.column("lang").to_pylist()], int)
    model = build(languages, lang, kept.column("gram").to_numpy().view(np.uint64), kept.column("n").to_numpy())
    return _calibrate(model, docs)


def _calibrate(model: Model, docs: DataFrame) -> Model:
    """Set each language's limit on all of its own texts, in thousandths of a nat."""

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(model.entropy(texts)), pa.list_(pa.float64()))]

    scored = map_texts(docs.where("lang is not null and text is not null"), run, "nats array<double>", keep="lang string")
    own = F.get("nats", F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang")).cast("int") - 1)
    # equal steps are counted first, so that a language's texts never meet in one task
    steps = scored.select("lang", own.alias("nats")).where(~F.isnan("nats")).groupBy(
        "lang", F.ceil(F.col("nats") * 1000).alias("step")).agg(F.count("*").alias("n"))
    found = {r.lang: r.limit for r in steps.groupBy("lang").agg(
        (F.percentile("step", F.lit(ACCEPTED), F.col("n")) / 1000).alias("limit")).collect()}
    limits = np.array([found.get(name, np.inf) for name in model.languages])
    return Model(model.languages, model.grams, model.seen, model.contexts, model.backoff, model.unseen, limits)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, lang_pred, score, nats, accepted``.

    ``score`` is the winner's share among the languages, from 0 to 1; ``nats``
    is what a letter costs under it; ``accepted`` is false if that is more than
    nearly all its own texts need.  A text without a letter (null and empty
    ones too) is ``und`` with score zero, and not accepted; so is every text if
    no language was learned.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        if not model.languages:
            n = len(texts)
            return [pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.array([None] * n, pa.float64()), pa.array([False] * n)]
        nats = model.entropy(texts)
        none = np.isnan(nats[:, 0])
        nats[none] = 0
        best = nats.argmin(axis=1)
        least = nats.min(axis=1)
        share = 1 / np.exp(_SHARPNESS * (least[:, None] - nats)).sum(axis=1)
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(none, len(model.languages), best)))
        return [names, pa.array(np.where(none, 0, share)), pa.array(least, mask=none),
                pa.array(~none & (least <= model.limits[best]))]

    return map_texts(docs, run, "lang_pred string, score double, nats double, accepted boolean")
