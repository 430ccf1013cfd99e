"""Near-duplicate texts by SimHash, found through shared fingerprint blocks.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles.  Two fingerprints that differ in at most ``max_bits`` bits leave some
of their blocks untouched; joining on those blocks finds every such pair
without comparing all of them, and the Hamming distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.llm.graph import components, stars
from fleetlane.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Shingles whose bits are counted at once.
_STEP = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one text; zero if it has no word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  Repeated shingles count each time; a text with fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _STEP):
        bits = np.unpackbits(hashes[i : i + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text) and ``fp`` (the fingerprint's bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps.view(np.int64))], ["doc_id", "copy", "fp"])

    ids = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.col("text").cast("string"))
    return ids.mapInArrow(run, "doc_id long, copy long, fp long")


def block_keys(fp: Column, max_bits: int = MAX_BITS, blocks: int | None = None) -> Column:
    """Keys that two fingerprints share if they differ in ``max_bits`` bits at most.

    The 64 bits are split into ``blocks``, twice as many as ``max_bits`` unless
    given.  All but ``max_bits`` of them stay whole in a close pair, so each
    choice of that many blocks is a key.  With three bits that is 20 keys of
    about 32 bits, selective enough that unrelated texts seldom meet even among
    billions.
    """
    count = blocks or max(2 * max_bits, 1)
    edges = [round(64 * i / count) for i in range(count + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(count), count - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])


def _links(max_bits: int):
    """Scan rows sorted by key; link close fingerprints among rows of one key.

    Rows are compared with the next one, then the one after it, and so on
    while any key still matches.  Links found are reduced to one per node as
    they come, so the output never holds all pairs of a dense group.
    """
    empty = np.zeros(0, np.int64)

    def close(key: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        a = b = empty
        at, step = np.arange(len(key)), 0
        while len(at):
            step += 1
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
            if len(near):
                a, b = np.append(a, node[near]), np.append(b, node[near + step])
                if len(a) > 1 << 20:
                    a, b = stars(a, b)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (stars(a, b) if len(a) else (a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [empty, empty.view(np.uint64), empty]
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows[1] = rows[1].view(np.uint64)
            held = [np.concatenate(x) for x in zip(held, rows, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:  # the last key may go on in the next batch
                yield close(*(x[:whole] for x in held))
                held = [x[whole:] for x in held]
        yield close(*held)

    return run


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, copy, fp, component_id`` of every row.

    Equal fingerprints are merged before blocks are built, so a group of exact
    copies costs one row however large it is.
    """
    spark = docs.sparkSession
    fps = materialize(spark, fingerprints(docs, shingle_words), "simhash_fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("node"))
    keyed = distinct.where("node is not null").select(F.explode(block_keys(F.col("fp"), max_bits)).alias("key"), "fp", "node")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")
    groups = distinct.join(components(links), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    # written first, so that Spark can split the rows of one very common fingerprint when it joins
    return fps.join(materialize(spark, groups, "simhash_groups"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked by ``max_bits`` bits or fewer.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns one row
    for each input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that links reach.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows are repeated in the result.  Rows without a doc_id get the
    smallest doc_id of the rows with their fingerprint and what it links to, or
    null if none of those has one.
    """
    return _groups(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the group's smallest doc_id stays; if rows repeat that id, it
    is one of them.  Rows without a doc_id only stay if no row of their group
    has one: one for each fingerprint.
    """
    rows = _groups(docs, shingle_words, max_bits).groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("fp"), "doc_id", "copy").count()
    best = rows.groupBy("component_id", "fp").agg(
        F.min(F.when(F.col("doc_id").isNotNull() | F.col("component_id").isNull(), F.struct("doc_id", "copy", "count"))).alias("b"))
    best = materialize(docs.sparkSession, best.select("b.*"), "simhash_representatives")
    own = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    keyed = docs.select(own, docs.doc_id.cast("long").alias("doc_id"), F.xxhash64(docs.text).alias("copy"))

    def stay(best: DataFrame) -> DataFrame:
        return keyed.join(best, keyed.doc_id.eqNullSafe(best.doc_id) & (keyed["copy"] == best["copy"]), "left_semi")

    # rows that are equal in both are told apart by nothing, so one of them is picked
    again = stay(best.where("count > 1")).dropDuplicates(["doc_id", "copy"])
    return stay(best.where("count = 1")).unionAll(again).select("row.*")
