"""Words of a batch of texts as numpy arrays, hashed without a Python loop.

The functions work on the UTF-8 bytes that Arrow hands over, so a batch of
texts costs a few passes over its bytes.  Every array has one entry per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text handled at once; a single longer text is handled on its own.
CHUNK_BYTES = 4 << 20

_PRIME = np.uint64(0x100000001B3)
_START = np.uint64(0xCBF29CE484222325)
# Longer words are hashed one by one: they are rare, and may be very long.
_VECTOR_BYTES = 48
# 1 for letters, 2 for punctuation
_KIND = np.array([1 if chr(b).isalpha() else 2 if chr(b) in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~" else 0
                  for b in range(128)] + [0] * 128, np.uint8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, joined, and the offsets of each text; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters of UTF-8 bytes."""
    low = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    if len(data) > 1:
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        low[1:] += accented.astype(np.uint8) << 5
    return low


@dataclass
class Words:
    """Word ``i`` is ``data[start[i] : start[i] + length[i]]`` of text ``text[i]``."""

    start: np.ndarray
    length: np.ndarray
    text: np.ndarray


def joints(data: np.ndarray) -> np.ndarray:
    """Places where a Latin letter meets ASCII punctuation, either way round.

    Tokenizers that split letters from other characters never join across
    them.  Apostrophes don't count, as contractions span them, nor do the signs
    that special tokens such as ``<|endoftext|>`` are written with.
    """
    kind = _KIND[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[~np.isin(data[accented + 1], [0x97, 0xB7])]
    kind[accented] = kind[accented + 1] = 1
    return np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Runs of bytes for which ``inside`` (a table of 256 booleans) holds, also split at ``cuts``."""
    is_in = np.zeros(len(data) + 1, bool)
    is_in[:-1] = inside[data]
    fresh = is_in.copy()
    fresh[1:] &= ~is_in[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    fresh[edges] = is_in[edges]
    start = np.flatnonzero(fresh)
    # a word ends before the next byte outside, or where the next word starts
    stops = ~is_in
    stops[edges] = True
    at = np.flatnonzero(stops)
    end = at[np.searchsorted(at, start, "right")] if len(start) else start
    return Words(start, end - start, np.searchsorted(offsets, start, "right") - 1)


def hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.full(len(words.start), _START)
    active = np.arange(len(out))
    for k in range(_VECTOR_BYTES):
        active = active[words.length[active] > k]
        if not len(active):
            break
        out[active] = (out[active] ^ data[words.start[active] + k]) * _PRIME
    for i in np.flatnonzero(words.length > _VECTOR_BYTES):
        a = words.start[i]
        out[i] = xxhash.xxh64_intdigest(data[a : a + words.length[i]].tobytes())
    return mix(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def distinct(data: np.ndarray, words: Words) -> tuple[list[bytes], np.ndarray]:
    """The different words, and for each word its place among them."""
    _, first, place = np.unique(hashes(data, words), return_index=True, return_inverse=True)
    raw = data.tobytes()
    ends = words.start + words.length
    return [raw[a:b] for a, b in zip(words.start[first].tolist(), ends[first].tolist(), strict=True)], place


def gather(values: np.ndarray, ends: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists ``pick`` of those that end at ``ends`` within ``values``; also each list's length."""
    size = np.diff(ends, prepend=0)
    n = size[pick]
    at = np.repeat((ends - size)[pick] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return values[at], n
