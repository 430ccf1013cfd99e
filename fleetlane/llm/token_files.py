"""Token ids of a corpus in word-aligned binary files (Simple-8b).

A 64-bit word starts with a four-bit selector that says how many ids of which
width follow.  Ids that are too wide for any word are kept aside, and a word
points at them.  Every block of ids starts on a word of its own, so a reader
can begin anywhere and decode with a few array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlane.llm import words
from fleetlane.llm.lexicon import byte_letters

# Ids per block.
BLOCK = 4096
# Ids per word and bits per id, by selector; selector 14 points at an id kept aside.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ASIDE = 14
_INSIDE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Lower-case letters of Latin-1, in UTF-8.
_LATIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
# Words whose ids a task remembers.
_REMEMBERED = 300_000

_FIELDS = ("part int, before long, n long, doc_ids array<long>, ends array<long>, "
           "words binary, offsets array<int>, aside array<long>")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and ids of over 60 bits."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    end = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    # widths of each block's ids, with room behind them for a word that isn't full
    wide = np.zeros((-(-n // BLOCK), BLOCK + COUNTS[0]), np.uint8)
    full = np.zeros(len(wide) * BLOCK, np.uint8)
    full[:n] = np.frexp(ids.astype(float))[1]
    wide[:, :BLOCK] = full.reshape(-1, BLOCK)
    most = {1: wide}  # widest of so many ids from each one on
    while 2 * max(most) <= COUNTS[0]:
        k = max(most)
        most[2 * k] = np.maximum(most[k][:, :-k], most[k][:, k:])
    choice = np.full((len(wide), BLOCK), ASIDE, np.int8)
    for s in range(ASIDE - 1, -1, -1):  # the selector with most ids that still fits wins
        k = 1 << int(COUNTS[s]).bit_length() - 1
        rest = COUNTS[s] - k
        widest = np.maximum(most[k][:, :BLOCK], most[k][:, rest : rest + BLOCK])
        np.copyto(choice, s, where=widest <= BITS[s])
    choice = choice.ravel()[:n]
    after = np.minimum(np.arange(n) + COUNTS[choice], end).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = after[i]
    starts = np.array(starts, np.int64)
    chosen = choice[starts] if n else starts
    out = chosen.astype(np.uint64)
    padded = np.append(ids, np.zeros(60, np.uint64))
    for s in range(ASIDE):
        at = np.flatnonzero(chosen == s)
        place = starts[at][:, None] + np.arange(COUNTS[s])
        part = np.where(place < end[starts[at]][:, None], padded[place], np.uint64(0))
        shift = (4 + BITS[s] * np.arange(COUNTS[s])).astype(np.uint64)
        out[at] |= np.bitwise_or.reduce(part << shift, axis=1)
    aside = np.flatnonzero(chosen == ASIDE)
    out[aside] |= np.arange(len(aside), dtype=np.uint64) << np.uint64(4)
    return out, np.searchsorted(starts, np.arange(0, n, BLOCK)), ids[starts[aside]]


def unpack(packed: np.ndarray, offsets: np.ndarray, aside: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` made these words from."""
    selector = (packed & np.uint64(15)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.searchsorted(offsets, np.arange(len(packed)), "right") - 1
    start = before - before[offsets[block]] + block * BLOCK if len(packed) else before
    end = np.minimum((block + 1) * BLOCK, n)
    ids = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        at = np.flatnonzero(selector == s)
        if s == ASIDE:
            ids[start[at]] = aside[(packed[at] >> np.uint64(4)).astype(np.int64)]
            continue
        shift = (4 + BITS[s] * np.arange(COUNTS[s])).astype(np.uint64)
        part = packed[at][:, None] >> shift & np.uint64((1 << int(BITS[s])) - 1)
        place = start[at][:, None] + np.arange(COUNTS[s])
        inside = place < end[at][:, None]
        ids[place[inside]] = part[inside]
    return ids


class Encoder:
    """Ids of whole texts, asking the tokenizer once per distinct word.

    Only for byte-level tokenizers that drop white space and case and split
    words from punctuation, so that a word's ids don't depend on what is
    around it.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.known: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> list[int]:
        if word.isalpha():  # ASCII letters are what the model itself reads
            return [t.id for t in self.tokenizer.model.tokenize(word.decode())]
        if _LATIN.fullmatch(word):  # so are letters with an accent, once their bytes are spelled out
            return [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def __call__(self, part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts whose joined bytes are ``part``, and how many each text has."""
        if b"<|" not in part.tobytes():  # special tokens are only found in their own case
            part = words.lower_latin(part)
            plain = True
        else:
            plain = False
        found = words.split(part, offsets, _INSIDE, words.joints(part))
        different, place = words.distinct(part, found)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for w in different:
            if w not in self.known:
                ids = self._encode(w) if plain else self.tokenizer.encode(w.decode(), add_special_tokens=False).ids
                self.known[w] = np.array(ids, np.uint32).tobytes()
        ids = [self.known[w] for w in different]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        flat, n = words.gather(np.frombuffer(b"".join(ids), np.uint32), ends, place)
        return flat, np.bincount(found.text, n, len(offsets) - 1).astype(np.int64)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, in ascending order of doc_id, to ``path``.

    ``tokenizer`` is the path of a tokenizer description.  ``end_id`` closes
    each document; null and empty texts have nothing else.  Null doc_ids come
    first, and rows of equal doc_id are ordered by a hash of their text.

    The files are Parquet with one row per few thousand documents: the packed
    words, the word each block begins at, and where each document ends.
    """
    with open(tokenizer, encoding="utf-8") as f:
        description = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = Encoder(description), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = words.text_bytes(batch.column(1))
            for a, b in words.chunks(offsets):
                ids, n = encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                ids = np.insert(ids, np.cumsum(n), end_id)
                packed, starts, aside = pack(ids)
                row = [part, before, len(ids), batch.column(0)[a:b].to_pylist(), np.cumsum(n + 1),
                       packed.tobytes(), starts, aside.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)
                before += len(ids)

    names = [f.split()[0] for f in _FIELDS.split(", ")]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.list_(pa.int32()), longs]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _FIELDS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_FIELDS).parquet(path)
    # one row per file part, so this window and its broadcast are small
    sums = files.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, docs, ends, packed, offsets, aside in zip(*batch.columns, strict=True):
                ids = unpack(np.frombuffer(packed.as_py(), np.uint64), offsets.values.to_numpy(),
                             aside.values.to_numpy().view(np.uint64), n.as_py()).astype("<u4")
                ends = ends.values.to_numpy()
                starts = np.append(0, ends[:-1])
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(ids.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(starts + start.as_py()), raw], ["doc_id", "start", "ids"])

    return files.join(F.broadcast(sums), "part").select(F.col("base") + F.col("before"), "n", "doc_ids", "ends", "words", "offsets", "aside").mapInArrow(
        run, "doc_id long, start long, ids binary")
