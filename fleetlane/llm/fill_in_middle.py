"""Fill-in-the-middle: cut texts in three and move the middle to the end.

A model that reads the rearranged text learns to write what belongs between a
given prefix and suffix.  Cuts fall between characters.  They are found on
the UTF-8 bytes, eight at a time: the bytes that end a character are marked
in 64-bit words, counted per word, and a cut is looked up in the running
counts first and inside its word then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.llm.words import chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


class Units:
    """Where the characters of some UTF-8 bytes end.  ``count`` and ``offset`` are inverse."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # a byte 10xxxxxx goes on with a character, any other one begins one
        begins = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & _ONES
        # a character ends where the next byte begins one
        self.ends = begins >> np.uint64(8) | np.append(begins[1:], _ONES) << np.uint64(56)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))

    def count(self, offset: np.ndarray) -> np.ndarray:
        """Characters that end before each offset."""
        inside = (np.uint64(1) << (offset % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[offset // 8] + np.bitwise_count(self.ends[offset // 8] & inside)

    def offset(self, count: np.ndarray) -> np.ndarray:
        """The offset right after so many characters."""
        word = np.maximum(np.searchsorted(self.before, count) - 1, 0)
        left = (count - self.before[word]).astype(np.uint64)
        # byte k of the product counts the ends in bytes 0 to k; its top bit then tells if they are enough
        enough = ((self.ends[word] * _ONES | _TOPS) - left * _ONES) & _TOPS
        return np.where(count > 0, word * 8 + 9 - np.bitwise_count(enough), 0)


def _pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        data, offsets = text_bytes(batch.column(1))
        cuts = np.stack([batch.column(i).to_numpy() for i in (2, 3)])
        for a, b in chunks(offsets):
            text = data[offsets[a] : offsets[b]]
            at = offsets[a : b + 1] - offsets[a]
            units = Units(text)
            first = units.count(at)
            n = np.diff(first)
            cut = np.sort(cuts[:, a:b] % (n + 1), axis=0)
            one, two = units.offset(first[:-1] + cut)
            raw = text.tobytes()
            strings = [pa.array([raw[i:j] for i, j in zip(start, end, strict=True)], pa.binary()).cast(pa.string())
                       for start, end in ((at[:-1], one), (one, two), (two, at[1:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), batch.column(4).slice(a, b - a), pa.array(n), pa.array(cut[0]),
                 pa.array(cut[1] - cut[0]), *strings],
                ["doc_id", "form", "n", "prefix_chars", "middle_chars", "prefix", "middle", "suffix"])


def rearrange(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Move a random middle part of ``percent`` of 100 texts to the end.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns, per row,
    ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars``
    (null if the text stays as it is) and the new ``text``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` of 100 rearranged texts
    * ``plain``: the text itself, also where it is null (then empty), empty or holds one of the three marks

    Everything random comes from a hash of ``seed`` and doc_id, so it is the
    same in every run; rows with equal ids and texts get equal results, and a
    null id counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (F.col("text") == "") | F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains(
        "text", F.lit(MIDDLE)) | (draw[2] % 100 >= percent)
    form = F.when(plain, PLAIN).when(draw[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = docs.select(F.col("doc_id").cast("long"), text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", draw[0].alias("one"), draw[1].alias("two"), form.alias("form")).mapInArrow(
        _pieces, "doc_id long, form string, n long, prefix_chars long, middle_chars long, prefix string, middle string, suffix string")
    moved = F.col("form") != PLAIN
    return cut.select(
        "doc_id", "n", "form", F.when(moved, F.col("prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.concat("prefix", "middle", "suffix")).alias("text"))


def restore(text: Column, form: Column) -> Column:
    """The original of a text that :func:`rearrange` returned."""
    first, second = {PREFIX_FIRST: (PREFIX, SUFFIX), SUFFIX_FIRST: (SUFFIX, PREFIX)}, {PREFIX_FIRST: "$1$3$2", SUFFIX_FIRST: "$2$3$1"}
    out = F.when(form == PLAIN, text)
    for name, (a, b) in first.items():
        out = out.when(form == name, F.regexp_replace(text, f"(?s)\\A{a}(.*){b}(.*){MIDDLE}(.*)\\z", second[name]))
    return out
