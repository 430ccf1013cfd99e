"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns every vector into 64 signs, so that
close vectors differ in few of them.  Codes are split into bytes, each with an
index of its own.  Two codes that differ in at most ``r`` bits differ in at
most ``r / 8`` bits of some byte, so looking up all bytes that near finds
every code within ``r``.  What is found is ranked by the vectors themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlane.sources.tables import materialize

BITS, BYTES = 64, 8
# Rows that the codes are learned from, those of them that measure the radius, and the share of neighbours it must hold.
SAMPLE, PROBES, RECALL = 4096, 512, 0.97
# Rows and queries that meet in one task.
ROWS, QUERIES = 8192, 8192
SEED = 12


@dataclass
class Codes:
    """What turns vectors of one length into codes, and how far neighbours are apart."""

    longest: float
    rotation: np.ndarray
    radius: int = BITS

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        """One more component gives all rows one length, so that the largest product has the smallest angle."""
        rest = np.maximum(self.longest**2 - (x * x).sum(axis=1), 0) ** 0.5
        return self._signs(np.column_stack([x, rest]))

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        return self._signs(np.column_stack([x, np.zeros(len(x))]))

    def _signs(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotation > 0, axis=1).view(np.uint64)[:, 0]


def learn(sample: np.ndarray, longest: float, rows: int, k: int) -> Codes:
    """Fit codes to a sample of ``rows`` vectors.

    Principal axes are rotated until they are as close to their signs as they
    get (several rotations if there are fewer than 64 axes).  The radius holds
    ``RECALL`` of the neighbours that a sample has of each other, counting as
    many of them as it has of the ``k`` nearest in all rows.
    """
    random = np.random.default_rng(SEED)
    x = np.column_stack([sample, np.maximum(longest**2 - (sample * sample).sum(axis=1), 0) ** 0.5])
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :BITS]
    y, turns = x @ axes, []
    while sum(t.shape[1] for t in turns) < BITS:
        turn = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(30):
            u, _, v = np.linalg.svd(y.T @ np.sign(y @ turn))
            turn = u @ v
        turns.append(axes @ turn)
    codes = Codes(longest, np.concatenate(turns, axis=1)[:, :BITS])
    near = min(-(-k * len(x) // rows), len(x) - 1)
    if near > 0:
        asked = sample[:PROBES]
        score = asked @ sample.T
        np.fill_diagonal(score, -np.inf)
        best = np.argpartition(-score, near - 1, axis=1)[:, :near]
        apart = np.bitwise_count(codes.of_queries(asked)[:, None] ^ codes.of_rows(sample)[best])
        codes.radius = int(np.quantile(apart, RECALL, method="higher"))
    return codes


class Index:
    """Codes that can be looked up by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = codes.view(np.uint8).reshape(-1, BYTES)
        self.order = np.concatenate([np.argsort(parts[:, i], kind="stable") for i in range(BYTES)])
        sizes = np.stack([np.bincount(parts[:, i], minlength=256) for i in range(BYTES)])
        self.end = np.cumsum(sizes).reshape(BYTES, 256)
        self.start = self.end - sizes

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        part, change = _lookups(radius)
        value = np.array([code]).view(np.uint8)[part] ^ change
        start, size = self.start[part, value], self.end[part, value] - self.start[part, value]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        met = np.zeros(len(self.codes), bool)
        met[self.order[at]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


@lru_cache
def _lookups(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte number and change of every lookup: the first bytes may differ in one bit more than the last ones."""
    most = [radius // BYTES - (i > radius % BYTES) for i in range(BYTES)]
    ones = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(int)
    changes = [np.flatnonzero(ones <= m) for m in most]
    return np.repeat(np.arange(BYTES), [len(c) for c in changes]), np.concatenate(changes).astype(np.uint8)


def _matrix(vectors: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the vectors that have ``width`` components."""
    vectors = vectors.combine_chunks()
    at = np.flatnonzero(np.diff(vectors.offsets.to_numpy()) == width)
    return at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(at), width)


def _search(models: dict[int, Codes], k: int):
    """The ``k`` nearest rows of a block for every query of a block."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        for width in np.unique(np.diff(queries.column("vector").combine_chunks().offsets.to_numpy())) if len(queries) and len(rows) else []:
            asked, q = _matrix(queries.column("vector"), int(width))
            at, x = _matrix(rows.column("vector"), int(width))
            ids, own = rows.column("vec_id").to_numpy()[at], queries.column("vec_id").to_numpy()[asked]
            codes = models.get(int(width))  # lengths that the sample lacks are rare: all of their rows are ranked
            index = Index(codes.of_rows(x)) if codes else None
            for query, vector, code in zip(own, q, codes.of_queries(q) if codes else own, strict=True):
                radius = codes.radius if codes else BITS
                while True:
                    near = index.within(code, radius) if radius < BITS else np.arange(len(x))
                    near = near[ids[near] != query]
                    if len(near) >= k or radius >= BITS:
                        break
                    radius += BYTES
                score = (x[near] * vector).sum(axis=1)
                if len(near) > k:
                    best = score >= np.partition(score, -k)[-k]
                    near, score = near[best], score[best]
                first = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(first), query), ids[near[first]], score[first]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, t) for t in (int, int, float)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def _fit(rows: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared, one for each id."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda v: v != 0) & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(usable).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query.

    Both tables have ``vec_id`` and ``embedding`` (array of numbers); other
    columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; equal scores are
    ranked by vec_id.  A query gets all rows if there are fewer than ``k``,
    but never the row that has its own id.

    Rows without an id, and vectors that are null, empty, zero or hold a null
    or a value that is not finite, take no part.  Of rows with the same id the
    least vector counts.  Vectors of different length are never compared.

    Every block of queries meets every block of rows, in a task of bounded
    size.  The codes are learned from ``SAMPLE`` rows, but all rows are indexed.
    Where neighbours are hardly closer than any other rows, the radius is wide
    and the search looks at a large part of each block.
    """
    spark = rows.sparkSession
    rows = materialize(spark, _fit(rows), "vectors_to_search")
    queries = materialize(spark, _fit(queries), "vectors_to_find")
    width, square = F.size("vector"), F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    sample: dict[int, list] = {}
    for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect():
        sample.setdefault(len(r.vector), []).append(r.vector)
    sizes = {r.width: r for r in rows.where(width.isin(list(sample))).groupBy(width.alias("width")).agg(
        F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest")).collect()}
    models = {w: learn(np.array(x), sizes[w].longest, sizes[w].n, k) for w, x in sample.items()}

    row_blocks = -(-sum(r.n for r in sizes.values()) // ROWS) or 1
    query_blocks = -(-queries.count() // QUERIES) or 1
    block = F.xxhash64("vec_id")

    def meeting(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(block, F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    found = meeting(queries, "q", query_blocks, "r", row_blocks).groupBy("q", "r").cogroup(
        meeting(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r")).applyInArrow(
        _search(models, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
