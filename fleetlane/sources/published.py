"""Tables of a fleet folder that change together.

A fleet folder is used like any table folder, but its tables can be replaced.
``_published`` in it holds numbered versions; each lists, for every table, the
Parquet snapshots that make it up.  :func:`fleetlane.sources.tables.read_table`
follows the newest version, so every job that is given the folder reads the
tables of one version without knowing where they are.

A version is a single small file, which Spark's commit puts in place as a
whole.  Until then the one before it stays in force, and jobs that still read
it keep their files: snapshots are never changed or removed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ENTRIES = "table string, path string, version long"


def _versions(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_ENTRIES).parquet(f"{folder.rstrip('/')}/_published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, folder: str) -> tuple[int, dict[str, list[str]]]:
    """The version in force, and the snapshots of each of its tables; 0 and none in a plain table folder."""
    versions = _versions(spark, folder)
    if versions is None:
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0]
    tables: dict[str, list[str]] = {}
    for r in versions.where(F.col("version") == newest).orderBy("path").collect():
        tables.setdefault(r["table"], []).append(r["path"])
    return newest, tables


def publish(spark: SparkSession, folder: str, changed: dict[str, list[str]], onto: int) -> int:
    """Put new snapshots of some tables in force, all at once, and return the new version.

    The other tables stay as they are in version ``onto``, which the new
    snapshots were made from.  If another version has replaced it since, this
    raises an error and changes nothing.
    """
    version, tables = current(spark, folder)
    if version != onto:
        raise ValueError(f"version {version} of {folder} was published after version {onto}, which these changes were made from")
    rows = [(name, path) for name, paths in {**tables, **changed}.items() for path in paths]
    spark.createDataFrame(rows, "table string, path string").coalesce(1).write.mode("errorifexists").parquet(
        f"{folder.rstrip('/')}/_published/version={version + 1}")
    return version + 1
