"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Close vectors have close projections on nearly every random line.  Vectors of
one label meet if they fall into the same cell of a few projections; there,
all further projections are sorted, every vector counts how often each other
one lies in the window around it, and pairs with enough collisions are checked
by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlane.llm.graph import components, stars
from fleetlane.sources.tables import materialize

COSINE = 0.93
# Cells: each of BANDS tables cuts DEPTH projections into steps, of WIDTH if links need COSINE.
BANDS, DEPTH, WIDTH = 20, 8, 2.2
# Sorted projections that count collisions, and the share of close pairs that must pass.
LINES, RECALL = 32, 0.9995
# Vectors of one cell that a task compares with as many others at most.
TILE = 1024
SEED = 5
# Pairs that a task holds at once, apart from those of a single vector.
_PAIRS = 1 << 16


def least_collisions(cosine: float, lines: int = LINES, recall: float = RECALL) -> int:
    """Collisions that a pair at ``cosine`` reaches with probability ``recall``.

    The window is as wide as such a pair's expected distance on a line, so it
    collides on about 68 of 100 lines, independently.
    """
    p = math.erf(math.sqrt(0.5))
    missed = 0.0
    for k in range(lines + 1):
        missed += math.comb(lines, k) * p**k * (1 - p) ** (lines - k)
        if missed > 1 - recall:
            return k
    return lines


def _directions(width: int) -> np.ndarray:
    """Random directions, in whole steps of 1/1024."""
    return np.round(np.random.default_rng(SEED).standard_normal((width, BANDS * DEPTH + LINES)) * 1024)


def project(unit: np.ndarray) -> np.ndarray:
    """Projections of unit vectors.

    Both sides are whole numbers, so sums are exact and a vector has the same
    cells in every task, whatever it is computed with.
    """
    return np.round(unit * (1 << 20)) @ _directions(unit.shape[1]) / (1 << 30)


def cells(projections: np.ndarray, cosine: float = COSINE) -> np.ndarray:
    """The cell of every vector in every band, as a hash.

    Steps are in proportion to the distance of a pair at ``cosine``, so it
    shares a cell with the same probability whatever the cosine is.
    """
    width = WIDTH * math.sqrt((1 - min(cosine, 1 - 1e-6)) / (1 - COSINE))
    shift = np.random.default_rng(SEED + 1).random(BANDS * DEPTH)
    step = np.floor(projections[:, : BANDS * DEPTH] / width + shift).astype(np.int64).view(np.uint64)
    out = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(step), axis=0)
    for k in range(DEPTH):
        out = (out ^ step[:, k::DEPTH]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width).astype(float)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _with_cells(cosine: float):
    """The cells of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column(2).offsets.to_numpy())
            for width in np.unique(size):
                at = pa.array(np.flatnonzero(size == width))
                label, h, vectors = (c.take(at) for c in batch.columns)
                found = cells(project(_unit(vectors, int(width))), cosine)
                yield pa.RecordBatch.from_arrays([label, h, pa.array(list(found), pa.list_(pa.int64()))], ["label", "h", "cells"])

    return run


def _compare(cosine: float):
    """Scan vectors sorted by tile: how many links each one has, and enough of them to connect its groups."""
    need, window = least_collisions(cosine), math.sqrt(2 - 2 * cosine)
    names = ["h", "n", "node", "other"]

    def compare(tile, label, band, crossed, side, h, node, copies, x: np.ndarray) -> pa.RecordBatch:
        lines = project(x)
        cell, lines = cells(lines, cosine), lines[:, BANDS * DEPTH :]
        # sorted lines: the ranks from lo to hi are those within the window around a vector
        rank, lo, hi = (np.empty(lines.shape, np.int32) for _ in range(3))
        for k in range(LINES):
            order = np.argsort(lines[:, k])
            rank[order, k] = np.arange(len(order))
            lo[:, k] = np.searchsorted(lines[order, k], lines[:, k] - window)
            hi[:, k] = np.searchsorted(lines[order, k], lines[:, k] + window, "right")
        # others to compare with: those further on in the tile, or its other block if it has two
        place = np.arange(len(tile))
        end = np.searchsorted(tile, tile, "right")
        other_block = np.searchsorted(tile * 2 + (side > 0), tile * 2 + 1)
        start = np.where(crossed, np.where(side == 0, other_block, end), place + 1)
        size = np.cumsum(end - start)
        links, u, v = np.zeros(len(tile), np.int64), node[:0], node[:0]
        first = 0
        while first < len(tile):
            last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + _PAIRS, "right")))
            n = (end - start)[first:last]
            p = np.repeat(place[first:last], n)
            q = np.arange(len(p)) + np.repeat(start[first:last] - (np.cumsum(n) - n), n)
            first = last
            hits = np.zeros(len(p), np.uint8)
            for k in range(LINES):
                hits += (rank[q, k] >= lo[p, k]) & (rank[q, k] < hi[p, k])
            met = (hits >= need) & (label[p] == label[q])
            p, q = p[met], q[met]
            # a pair that met in an earlier band was counted there
            earlier = (cell[p] == cell[q]) & (np.arange(BANDS) < band[p][:, None])
            p, q = p[~earlier.any(axis=1)], q[~earlier.any(axis=1)]
            close = np.einsum("ij,ij->i", x[p], x[q]) >= cosine
            p, q = p[close], q[close]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            u, v = stars(np.append(u, node[p]), np.append(v, node[q]))
        some = np.flatnonzero(links)
        counted, joined = pa.nulls(len(some), pa.int64()), pa.nulls(len(u), pa.int64())
        columns = [(h[some], joined), (links[some], joined), (counted, u), (counted, v)]
        return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(a), pa.array(b)]) for a, b in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            tile = held.column(0).to_numpy()
            whole = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            if whole:  # the last tile may go on in the next batch
                yield from sized(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield from sized(held)

    def sized(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        vectors = rows.column("vector").combine_chunks()
        size = np.diff(vectors.offsets.to_numpy())
        for width in np.unique(size):  # vectors of different length are never close
            at = pa.array(np.flatnonzero(size == width))
            part = rows.take(at)
            yield compare(*[part.column(i).to_numpy() for i in range(8)], _unit(vectors.take(at), int(width)))

    return run


def near_duplicates(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` (array of numbers) and ``label``, ignores
    other columns, and returns one row per input row: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (smallest vec_id reachable)
    and ``kept`` (true for that one).

    Rows without a label or id, and vectors that are null, empty, zero or hold
    a null or a value that is not finite, link with nothing.  Equal vectors
    are compared once, so copies cost nothing but still count as links.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), "label")
    fit = (F.size("vector") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("h", F.when(fit, F.xxhash64("vector", F.size("vector"))))
    distinct = materialize(spark, rows.where("h is not null").groupBy("label", "h").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct_vectors")
    label = distinct.schema["label"].dataType.simpleString()
    places = materialize(spark, distinct.select("label", "h", "vector").mapInArrow(
        _with_cells(cosine), f"label {label}, h long, cells array<long>").select(
        "label", "h", F.posexplode("cells").alias("band", "cell")), "vector_cells")

    # a cell that holds more than one tile is split into blocks, which meet in pairs
    where = ["label", "band", "cell"]
    full = places.groupBy(*where).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / TILE).cast("int")).drop("n")
    tiles = places.join(full, where).withColumn("own", F.pmod(F.xxhash64("h", F.lit(1)), "blocks").cast("int")).withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *where, "h",
        F.shiftright(F.xxhash64(*where, F.least("own", "met"), F.greatest("own", "met")), 2).alias("tile"),
        (F.col("own") != F.col("met")).alias("crossed"), (F.col("own") > F.col("met")).cast("int").alias("side"))
    links = tiles.join(distinct, ["label", "h"]).select(
        "tile", F.xxhash64("label").alias("label"), "band", "crossed", "side", "h", "node", "copies", "vector")
    links = materialize(spark, links.repartition("tile").sortWithinPartitions("tile", "side").mapInArrow(
        _compare(cosine), "h long, n long, node long, other long"), "vector_links")

    degree = links.where("h is not null").groupBy("h").agg(F.sum("n").alias("n"))
    groups = components(links.where("node is not null").select("node", "other"))
    known = materialize(spark, distinct.drop("vector").join(degree, "h", "left").join(groups, "node", "left").select(
        "label", "h", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector_groups")
    return rows.drop("vector").join(known, ["label", "h"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
