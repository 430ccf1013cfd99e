"""Numbering rows in a total order without funnelling them into one task.

``row_number()`` over an un-partitioned window moves every row to a single
partition.  :func:`global_rank` instead range-partitions the rows by the sort
keys, numbers each range locally, and adds the number of rows in all earlier
ranges (a table with one row per range, tiny by construction, so broadcasting
it is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlane.sources.tables import work_root

RANK = "rank"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = RANK) -> DataFrame:
    """``df`` with ``rank_col`` numbering all rows from 1 in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    work_root(df.sparkSession)
    # The input is checkpointed first, so the sampling pass that range
    # partitioning needs reads written rows instead of recomputing them.  The
    # range-partitioned rows are checkpointed too, so the local numbering and
    # the per-range counts see the same partition ids even if a task is retried.
    base = df.checkpoint(eager=True)
    ranged = base.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    out = local.join(F.broadcast(offsets), "__part")
    return out.withColumn(rank_col, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("int")) \
        .drop("__part", "__local", "__offset")


def rank_within(df: DataFrame, partition: list[str], order: list[Column], rank_col: str = RANK) -> DataFrame:
    """Number rows from 1 within each ``partition`` group in ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_within(df: DataFrame, partition: list[str], order: list[Column], first: int, last: int,
               rank_col: str = RANK) -> DataFrame:
    """Rows ranked ``first..last`` (inclusive) within each group.

    The upper bound lets Spark insert a partial per-group limit before the
    shuffle (``WindowGroupLimit``), so a group holding a third of all rows
    still sends at most ``last`` rows per input partition.
    """
    ranked = rank_within(df, partition, order, rank_col)
    return ranked.filter((F.col(rank_col) <= last) & (F.col(rank_col) >= first))
