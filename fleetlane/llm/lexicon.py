"""Byte-level BPE with a lexicon of frequent words in a minimal automaton.

The corpus' most frequent words and their ids are compiled into an acyclic
automaton that shares beginnings and endings.  Arcs carry numbers that add up
to a word's place in the table of ids.  Executors map the file into memory,
look up all words of a batch at once, and merge the other words exactly.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlane.llm import words
from fleetlane.llm.corpus import map_texts
from fleetlane.sources.tables import work_root

LEXICON_WORDS = 1 << 16
# Longer words are left to exact merging.
LONGEST = 32
_REMEMBERED = 1 << 16
_NEVER = 1 << 30

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word may start at white space that one of these follows: no white space
# begins with them, and no special token.
_FOLLOWS = np.isin(np.arange(256), [*range(33, 60), *range(61, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_SPACES = np.isin(np.arange(256), [9, 10, 13, 32])


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of a byte-level BPE description."""

    def __init__(self, description: str):
        model = json.loads(description)
        self.ids: dict[str, int] = model["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        if odd := [t for t in self.special if not regex.fullmatch(r"<\|\w+\|>", t)]:
            raise ValueError(f"special tokens must look like <|name|>: {odd}")
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()

    def merge(self, word: str) -> list[int]:
        """Ids of one word: neighbours merge by rank, the leftmost of equal ones first."""
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        n, ranks = len(parts), self.ranks
        if n <= LONGEST:  # looking at all pairs again is quicker than keeping a queue of them
            rank = [ranks.get(pair, _NEVER) for pair in zip(parts, parts[1:], strict=False)]
            while rank and (best := min(rank)) != _NEVER:
                i = rank.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del rank[i]
                if i:
                    rank[i - 1] = ranks.get((parts[i - 1], parts[i]), _NEVER)
                if i < len(rank):
                    rank[i] = ranks.get((parts[i], parts[i + 1]), _NEVER)
            return [self.ids[p] for p in parts]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                if (r := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged already
            parts[i], parts[j] = a + b, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((a + b, parts[k]))) is not None:
                    heapq.heappush(heap, (r, i, a + b, parts[k]))
            h = before[i]
            if h >= 0 and (r := ranks.get((parts[h], a + b))) is not None:
                heapq.heappush(heap, (r, h, parts[h], a + b))
        return [self.ids[p] for p in parts if p is not None]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens in it get their own."""
        out: list[int] = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in _WORDS.findall(part):
                    out += self.merge(word)
        return out

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens in order of id, joined, and where each one ends."""
        byte = {c: b for b, c in enumerate(self.letters)}
        tokens = {**{i: bytes(byte[c] for c in t) for t, i in self.ids.items()},
                  **{i: t.encode() for t, i in self.special.items()}}
        raw = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw])


def split(part: np.ndarray, offsets: np.ndarray) -> words.Words:
    """Cut texts before white space that a word follows, and between words and punctuation.

    No id ever spans such a place.
    """
    starts = np.zeros(len(part), bool)
    starts[:-1] = _SPACES[part[:-1]] & _FOLLOWS[part[1:]]
    starts[words.joints(part)] = True
    last = offsets[1:][offsets[1:] > 0] - 1
    starts[last] = False  # white space at the end of a text
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(starts)
    return words.Words(start, np.diff(np.append(start, len(part))), np.searchsorted(offsets, start, "right") - 1)


def compile_automaton(entries: list[tuple[bytes, list[int]]]) -> np.ndarray:
    """Minimal acyclic automaton of words and their ids, as one array of 32-bit integers.

    Words are added in order; when one leaves the path of the word before, the
    states it leaves behind are final and merge with equal ones.
    """
    entries = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple, int]] = []  # whether a word ends here, arcs, words from here on

    def freeze(ends: bool, arcs: list[tuple[int, int]]) -> int:
        key = (ends, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append((*key, ends + sum(states[t][2] for _, t in arcs)))
        return register[key]

    path: list[list] = [[False, []]]  # states of the current word that are still open
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = freeze(*path.pop())
            path[-1][1].append((previous[len(path) - 1], done))

    for word, _ in entries:
        close(len(os.path.commonprefix([previous, word])))
        path += [[False, []] for _ in word[len(path) - 1 :]]
        path[-1][0] = True
        previous = word
    close(0)
    root = freeze(*path[0])
    arcs = []  # (state and byte, target, words passed over)
    for s, (ends, out, _) in enumerate(states):
        passed = int(ends)
        for byte, target in out:
            arcs.append((s * 256 + byte, target, passed))
            passed += states[target][2]
    arcs = np.array(arcs, np.int64).reshape(-1, 3)
    ids = np.array([i for _, e in entries for i in e], np.int64)
    ends = np.cumsum([len(e) for _, e in entries])
    head = np.array([root, len(states), len(arcs), len(entries), len(ids)])
    return np.concatenate([head, [s[0] for s in states], *arcs.T, ends, ids]).astype(np.int32)


class Automaton:
    """Looks up many words at once in the array that :func:`compile_automaton` made."""

    def __init__(self, table: np.ndarray):
        root, states, arcs, entries, ids = (int(x) for x in table[:5])
        self.root = root
        self.final, self.arc, self.target, self.passed, self.ends, self.ids = np.split(
            table[5:], np.cumsum([states, arcs, arcs, arcs, entries]))

    def find(self, part: np.ndarray, found: words.Words) -> np.ndarray:
        """Place of each word in the lexicon, or -1."""
        place = np.zeros(len(found.start), np.int64)
        state = np.full(len(found.start), self.root)
        live = np.arange(len(found.start))
        if not len(self.arc):
            return np.full(len(live), -1)
        live = live[found.length <= LONGEST]
        state[found.length > LONGEST] = -1
        for k in range(LONGEST):
            live = live[found.length[live] > k]
            if not len(live):
                break
            arc = state[live].astype(np.int32) * 256 + part[found.start[live] + k]
            i = np.minimum(np.searchsorted(self.arc, arc), len(self.arc) - 1)
            hit = self.arc[i] == arc
            state[live[~hit]] = -1
            live, i = live[hit], i[hit]
            place[live] += self.passed[i]
            state[live] = self.target[i]
        return np.where((state >= 0) & (self.final[state] == 1), place, -1)


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[bytes]:
    """The ``size`` most frequent words of the whole corpus; ties go by their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = words.text_bytes(batch.column(0))
            for a, b in words.chunks(offsets):
                part = data[offsets[a] : offsets[b]]
                found = split(part, offsets[a : b + 1] - offsets[a])
                short = found.length <= LONGEST
                found = words.Words(found.start[short], found.length[short], found.text[short])
                different, place = words.distinct(part, found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(different, pa.binary()), pa.array(np.bincount(place, minlength=len(different)))], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(r.word) for r in top.select("word").collect()]


def _share(spark: SparkSession, table: np.ndarray) -> str:
    """Put the table into the shared folder and let every executor fetch it; returns its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/fleetlane/{name}")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = system.create(path)
    out.write(bytearray(table.tobytes()))
    out.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


def encode(docs: DataFrame, tokenizer: str, size: int = LEXICON_WORDS, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row: its text in a byte-level BPE vocabulary.

    If ``decoded``, ``text`` follows: what :func:`decode` makes of the ids, in
    the same pass.

    ``tokenizer`` is the path of the vocabulary's description.  ``ids`` are
    little-endian unsigned 32-bit integers.  Null and empty texts have none.
    The lexicon is made from ``docs`` and decides only how fast this is: words
    outside of it get the same ids by merging.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = Vocabulary(f.read())
    entries = [(w, vocabulary.encode(w.decode("utf-8"))) for w in frequent_words(docs, size)]
    name = _share(spark, compile_automaton(entries))
    # workers keep it from task to task
    shared = spark.sparkContext.broadcast((vocabulary, *vocabulary.table()))
    held: list = []

    def code(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        automaton, known = held
        vocabulary = shared.value[0]
        found = split(part, offsets)
        place = automaton.find(part, found)
        other = np.flatnonzero(place < 0)
        different, at = words.distinct(part, words.Words(found.start[other], found.length[other], found.text[other]))
        if len(known) > _REMEMBERED:
            known.clear()
        for w in different:
            if w not in known:
                known[w] = np.array(vocabulary.encode(w.decode("utf-8")), np.int32).tobytes()
        merged = [known[w] for w in different]
        place[other] = len(automaton.ends) + at
        ends = np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged))) // 4
        ids, n = words.gather(np.concatenate([automaton.ids, np.frombuffer(b"".join(merged), np.int32)]),
                              np.concatenate([automaton.ends, len(automaton.ids) + ends]).astype(np.int64), place)
        return ids, np.bincount(found.text, n, len(offsets) - 1).astype(np.int64)

    def run(texts: pa.Array) -> list[pa.Array]:
        if not held:
            held[:] = Automaton(np.memmap(SparkFiles.get(name), np.int32, "r")), {}
        data, offsets = words.text_bytes(texts)
        out, again = [pa.array([], pa.binary())], [pa.array([], pa.string())]
        for a, b in words.chunks(offsets):
            ids, n = code(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            out.append(_binary(ids.astype("<u4").tobytes(), np.cumsum(n) * 4))
            if decoded:
                again.append(_texts(out[-1], *shared.value[1:]))
        return [pa.concat_arrays(out), *([pa.concat_arrays(again)] if decoded else [])]

    return map_texts(docs, run, "ids binary, text string" if decoded else "ids binary")


def _texts(coded: pa.Array, raw: np.ndarray, ends: np.ndarray) -> pa.Array:
    """What lists of ids stand for, given the bytes of all tokens."""
    return pa.array([words.gather(raw, ends, np.frombuffer(ids.as_py(), "<u4"))[0].tobytes().decode("utf-8", "replace")
                     for ids in coded], pa.string())


def _binary(raw: bytes, ends: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(raw)]).cast(pa.binary())


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of :func:`encode`'s result.

    Bytes that are not valid UTF-8 become replacement characters.
    """
    with open(tokenizer, encoding="utf-8") as f:
        raw, ends = Vocabulary(f.read()).table()
    shared = coded.sparkSession.sparkContext.broadcast((raw, ends))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, ends = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch.column(1), raw, ends)], ["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
