"""What the corpus operators share: batches of texts in, columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, run: Callable[[pa.Array], list[pa.Array]], fields: str,
              keep: str = "doc_id long") -> DataFrame:
    """Apply ``run`` to batches of ``text`` and put what it returns beside the kept column.

    ``run`` gets the texts (nulls included) and returns one array per field.
    """
    name, kind = keep.split()
    names = [f.split()[0] for f in f"{keep}, {fields}".split(", ")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            yield pa.RecordBatch.from_arrays([b.column(0), *run(b.column(1))], names)

    return docs.select(F.col(name).cast(kind), F.col("text").cast("string").alias("text")).mapInArrow(
        batches, f"{keep}, {fields}")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def labelled_sample(labels: DataFrame, column: str, per_class: int, usable: Column | None = None) -> DataFrame:
    """``doc_id, label``: at most ``per_class`` documents of label 1 and as many of label 0.

    They are picked by a hash of the doc_id, so the sample is the same in every
    run and does not depend on how the table is stored.
    """
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    mixed = F.xxhash64("doc_id")
    return known.where("label = 1").orderBy(mixed, "doc_id").limit(per_class).unionAll(
        known.where("label = 0").orderBy(mixed, "doc_id").limit(per_class))
