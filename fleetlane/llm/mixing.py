"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should make up more of the mix than it does is repeated, one
that should make up less is thinned out.  Each document draws its own count
from its hash, so no source has to be ranked, sorted or held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 11
# A larger mean is split into draws of at most this much, which add up.
_MEAN_PER_DRAW = 8.0
# Counts above this have a probability under 1e-16 with that mean.
_MOST_PER_DRAW = 48


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source, weight``: each source's share of the rows, flattened by ``power``.

    One keeps the shares as they are, zero makes all sources equal.
    """
    return docs.groupBy("source").count().select("source", F.pow("count", F.lit(power)).alias("weight"))


def rates(docs: DataFrame, weights: DataFrame, size: float = 1.0) -> DataFrame:
    """``source, rate``: how often a document of each source should occur on average.

    The mix then has ``size`` times as many rows as ``docs``, split among the
    sources by their weights.  Sources without rows take no share; sources
    without a positive weight get rate zero.
    """
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    rows = docs.groupBy("source").count()
    known = rows.join(weights, rows.source.eqNullSafe(weights.source), "left").select(
        rows.source, "count", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = known.agg(F.sum("count").alias("rows"), F.sum("weight").alias("weights"))
    return known.join(F.broadcast(sums)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("rows") * size, F.col("weights") * F.col("count")),
                             F.lit(0.0)).alias("rate"))


def poisson(uniform: Column, mean: Column) -> Column:
    """Smallest count whose cumulative Poisson probability exceeds ``uniform``."""
    start = F.struct(F.lit(0).alias("n"), F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"))

    def step(s: Column, k: Column) -> Column:
        p = s.p * mean / k
        return F.when(s["sum"] > uniform, s).otherwise(
            F.struct((s.n + 1).alias("n"), p.alias("p"), (s["sum"] + p).alias("sum")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_PER_DRAW)), start, step, lambda s: s.n)


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights, in random order.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ... for each repeat; it
    replaces a column of that name).  ``docs`` needs ``doc_id``, ``text`` and
    ``source``; rows without a source
    form a source of their own, and rows equal in ``doc_id`` and ``text`` get
    the same count.  An empty table, or one whose weights are all zero, gives
    an empty mix.  The same input and seed give the same mix.
    """
    rate = rates(docs, weights, size)
    seeded = [F.lit(seed), F.col("row.doc_id"), F.xxhash64("row.text")]
    draws = F.greatest(F.ceil(F.col("rate") / _MEAN_PER_DRAW), F.lit(1)).cast("int")
    count = F.aggregate(F.sequence(F.lit(1), draws), F.lit(0),
                        lambda n, i: n + poisson(_uniform(*seeded, i), F.col("rate") / draws))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    kept = rows.join(rate, F.col("row.source").eqNullSafe(F.col("source"))).select("row", count.alias("n")).where("n > 0")
    copies = kept.select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", F.length("row.text"))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", "copy")
