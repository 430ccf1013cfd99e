"""Reading and writing the fleet tables as Parquet.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).  Readers cast every stored column
to the declared type from :mod:`fleetlane.schemas`, so an operator never has to
care which writer produced a file.

Writes never touch a dataset that the same job reads: every job writes a new
snapshot folder and returns a DataFrame read back from it, which also cuts the
lineage so a lost executor only recomputes from the written files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlane import schemas
from fleetlane.sources.published import current


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path for ``readStream`` that matches exactly ``<table>.parquet``.

    The file stream source needs a folder or a glob; written as a one-name
    glob, the path works whether the table is one file or a folder of parts.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def conform(df: DataFrame, schema: T.StructType, *, fill_missing: bool = False) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    With ``fill_missing`` a column that the stored layout lacks becomes a typed
    NULL instead of an error; that is how older layouts are brought forward.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            src = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                src = src.cast(field.dataType)
            cols.append(src.alias(field.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} missing; stored columns: {sorted(present)}")
    return df.select(cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one fleet table from a table folder with its declared schema.

    In a fleet folder, that is the table of the version in force (see
    :mod:`fleetlane.sources.published`).
    """
    paths = current(spark, folder)[1].get(name) or [table_path(folder, name)]
    return conform(spark.read.parquet(*paths), schemas.TABLES[name])


# Values that columns added by later layouts take on rows written before they
# existed; any other added column is NULL.
LATER_COLUMN_DEFAULTS = {
    "daily_summaries": {"motion_count": 0},
    "stop_locations": {"kind": "stop"},
    "users": {"role": "customer"},
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Bring rows of an older layout of ``table`` to its current schema.

    Columns the old layout lacks take their later default (``motion_count``
    0, ``kind`` 'stop', ``role`` 'customer') or NULL (environment and GNSS
    quality readings, for instance); existing columns are cast to the
    declared types.  Combined with ``unionByName(allowMissingColumns=True)``
    or Parquet schema merging, old and new files read as one table.
    """
    schema = schemas.TABLES[table]
    out = conform(df, schema, fill_missing=True)
    defaults = LATER_COLUMN_DEFAULTS.get(table, {})
    missing = [c for c in defaults if c not in df.columns]
    for c in missing:
        out = out.withColumn(c, F.lit(defaults[c]).cast(schema[c].dataType))
    return out.select(schemas.columns(schema))


def conform_legacy_telemetry(legacy: DataFrame) -> DataFrame:
    """Bring pings in the old export layout to the current telemetry schema.

    The old columns are copied unchanged; the columns added later (altitude,
    fix type, satellites and the environment readings) become NULL.  Repeated
    rows of the export stay repeated, so the result can be appended to
    telemetry as is.
    """
    return conform_table(legacy, "telemetry")


def work_root(spark: SparkSession) -> str:
    """Shared folder for snapshots and streaming checkpoints.

    Taken from the session's ``spark.checkpoint.dir`` (on a cluster this names
    shared storage, and it must be set).  Only a local-mode session without
    one, as in tests, gets a fresh local folder set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="fleetlane-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_snapshot_path(spark: SparkSession, name: str) -> str:
    """A snapshot path that no earlier run used."""
    return f"{work_root(spark)}/fleetlane/{name}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet snapshot at ``path``.

    The path must be new: a snapshot is never rewritten in place, so a job can
    read one snapshot and write the next without losing its input.
    ``sort_within`` clusters rows inside each file (e.g. by vehicle and time)
    so that Parquet row-group statistics let later scans skip data.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType | None = None,
                **kwargs) -> DataFrame:
    """Write ``df`` to a fresh snapshot and return it read back from storage."""
    path = new_snapshot_path(spark, name)
    write_snapshot(df, path, **kwargs)
    out = spark.read.parquet(path)
    return conform(out, schema) if schema is not None else out.select(df.columns)
