"""Connected components of links between rows, for near-duplicate groups."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links among a task's rows by one link from each to its smallest.

    Returns ``(node, smallest node it is connected to)`` for every node but the
    smallest ones: as many links as nodes at most, and the same components.
    """
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while not np.array_equal(jump := root[root], root):
            root = jump
        if np.array_equal(before, root):
            break
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches.

    ``links`` has two columns of one integer type; direction, order and
    repeats do not matter, and links to null or to oneself count for nothing.
    Returns ``node, component`` with ``component < node``: a node that is not
    listed is the smallest of its own component.

    Each pass hangs the larger neighbours of every node below its smallest
    neighbour, then does the same with the smaller ones, which shortens any
    path by about half.  Passes are written to the shared checkpoint folder,
    so a lost executor repeats one pass at most.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")
    ).distinct().checkpoint()
    said = _digest(now)
    if not said[0]:
        return now.select("node", F.col("low").alias("component"))
    for _ in itertools.count():
        both = now.unionAll(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        hung = both.join(lowest, "node").where(F.col("low") > F.col("node")).select(
            F.col("low").alias("node"), F.col("m").alias("low")
        ).distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("m"))
        now = hung.join(lowest, "node").where(F.col("low") != F.col("m")).select(
            F.col("low").alias("node"), F.col("m").alias("low")
        ).unionAll(lowest.select("node", F.col("m").alias("low"))).distinct().checkpoint()
        if said == (said := _digest(now)):
            return now.select("node", F.col("low").alias("component"))


def _digest(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal after a pass without change."""
    h = F.xxhash64("node", "low")
    return tuple(links.agg(F.count("*"), F.coalesce(F.sum(h % 1_000_003), F.lit(0)), F.coalesce(F.bit_xor(h), F.lit(0))).first())
