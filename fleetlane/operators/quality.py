"""Data-quality checks: reference counts behind delete guards, and an audit of
every key, reference and check constraint that Parquet cannot enforce.

Counts are always taken per child key *before* joining to the parents, so a
parent with many children never multiplies rows, and Spark aggregates
map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_KINDS = ("start", "stop", "end")


def _counts(child: DataFrame, key: str, name: str) -> DataFrame:
    return child.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias(name))


def _attach(parent: DataFrame, parent_key: str, counts: DataFrame, name: str) -> DataFrame:
    joined = parent.join(counts, parent[parent_key] == counts["_k"], "left").drop("_k")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def stop_visit_counts(stops: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Per stop (active or not): how many visits name it, of any vehicle."""
    out = _attach(stops.select(F.col("id").alias("stop_location_id"), "vehicle_id"), "stop_location_id",
                  _counts(waypoints, "stop_location_id", "visit_count"), "visit_count")
    return out.select("stop_location_id", "vehicle_id", "visit_count")


def driver_reference_counts(drivers: DataFrame, assignments: DataFrame, waypoints: DataFrame,
                            summaries: DataFrame) -> DataFrame:
    """Per driver: assignments, visits and summaries naming it, and their total."""
    out = drivers.select(F.col("id").alias("driver_id"), "user_id")
    for child, name in ((assignments, "assignment_count"), (waypoints, "waypoint_count"),
                        (summaries, "summary_count")):
        out = _attach(out, "driver_id", _counts(child, "driver_id", name), name)
    return out.withColumn("total", F.col("assignment_count") + F.col("waypoint_count") + F.col("summary_count"))


def sensor_ping_counts(sensors: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per sensor (active or not): stored pings with its id, repeats counted."""
    out = _attach(sensors.select(F.col("id").alias("sensor_id"), "vehicle_id", "serial_number"), "sensor_id",
                  _counts(telemetry, "sensor_id", "ping_count"), "ping_count")
    return out.select("sensor_id", "vehicle_id", "serial_number", "ping_count")


# ------------------------------------------------------------------- audit

def _breach(df: DataFrame, table: str, key: Column, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), key.cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"))


def _duplicates(df: DataFrame, table: str, cols: list[str], rule: str, row_key: Column) -> DataFrame:
    """Every row whose values in ``cols`` (all non-NULL) are shared with another row."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    shared = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return _breach(keyed.join(shared, cols, "left_semi"), table, row_key, rule)


def _orphans(child: DataFrame, table: str, col: str, parent: DataFrame, row_key: Column) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` names no ``parent`` id."""
    ids = parent.select(F.col("id").alias(col)).distinct()
    missing = child.filter(F.col(col).isNotNull()).join(ids, col, "left_anti")
    return _breach(missing, table, row_key, f"orphan:{col}")


def constraint_audit(t: dict[str, DataFrame]) -> DataFrame:
    """One row ``(table_name, row_key, rule)`` per breach found in the tables.

    ``t`` maps table names to DataFrames: users, vehicles, drivers, sensors,
    stop_locations, vehicle_assignments, telemetry, waypoints and
    daily_summaries.  Clean data gives no rows.
    """
    summary_key = F.concat_ws("|", F.col("vehicle_id").cast("string"), F.col("summary_date").cast("string"))
    parts: list[DataFrame] = []
    for table in ("users", "vehicles", "drivers", "sensors", "stop_locations", "vehicle_assignments",
                  "telemetry", "waypoints"):
        parts.append(_duplicates(t[table], table, ["id"], "duplicate:id", F.col("id")))
    parts += [
        _duplicates(t["users"], "users", ["username"], "duplicate:username", F.col("id")),
        _duplicates(t["users"], "users", ["email"], "duplicate:email", F.col("id")),
        _duplicates(t["vehicles"], "vehicles", ["plate"], "duplicate:plate", F.col("id")),
        _duplicates(t["sensors"], "sensors", ["serial_number"], "duplicate:serial_number", F.col("id")),
        _duplicates(t["daily_summaries"], "daily_summaries", ["vehicle_id", "summary_date"],
                    "duplicate:vehicle_id,summary_date", summary_key),
    ]
    for child, col, parent in (
        ("vehicles", "user_id", "users"), ("drivers", "user_id", "users"),
        ("sensors", "vehicle_id", "vehicles"), ("stop_locations", "vehicle_id", "vehicles"),
        ("vehicle_assignments", "vehicle_id", "vehicles"), ("telemetry", "vehicle_id", "vehicles"),
        ("waypoints", "vehicle_id", "vehicles"), ("daily_summaries", "vehicle_id", "vehicles"),
        ("vehicle_assignments", "driver_id", "drivers"), ("waypoints", "driver_id", "drivers"),
        ("daily_summaries", "driver_id", "drivers"), ("telemetry", "sensor_id", "sensors"),
        ("waypoints", "stop_location_id", "stop_locations"),
    ):
        key = summary_key if child == "daily_summaries" else F.col("id")
        parts.append(_orphans(t[child], child, col, t[parent], key))

    va = t["vehicle_assignments"]
    parts.append(_breach(va.filter(F.col("released_date") < F.col("assigned_date")), "vehicle_assignments",
                         F.col("id"), "released_before_assigned"))
    wp = t["waypoints"]
    parts.append(_breach(wp.filter(F.col("departed_at") < F.col("arrived_at")), "waypoints",
                         F.col("id"), "departed_before_arrived"))
    st = t["stop_locations"]
    parts.append(_breach(st.filter(~F.coalesce(F.col("kind").isin(*VALID_KINDS), F.lit(False))),
                         "stop_locations", F.col("id"), "bad_kind"))

    open_rows = va.filter(F.col("released_date").isNull())
    parts.append(_duplicates(open_rows, "vehicle_assignments", ["vehicle_id"], "second_open_assignment",
                             F.col("id")))
    parts.append(_duplicates(t["drivers"], "drivers", ["user_id", "license_no"], "repeated_license", F.col("id")))
    for kind in ("start", "end"):
        parts.append(_duplicates(st.filter(F.col("kind") == kind), "stop_locations", ["vehicle_id"],
                                 f"second_{kind}", F.col("id")))
    return reduce(DataFrame.unionByName, parts).distinct()


def stop_kind_demotion(stops: DataFrame) -> DataFrame:
    """At most one ``start`` and one ``end`` stop per vehicle.

    Among a vehicle's stops of kind start (and separately end), active or
    not, the latest ``created_at`` keeps the kind, ties to the larger id; the
    others become ``stop``.  Returns every stop with ``kind_before`` and the
    new ``kind``; other columns are unchanged.  Idempotent.
    """
    special = F.col("kind").isin("start", "end")
    w = Window.partitionBy("vehicle_id", "kind").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = stops.withColumn("_r", F.when(special, F.row_number().over(w)))
    return ranked.withColumn("kind_before", F.col("kind")).withColumn(
        "kind", F.when(special & (F.col("_r") > 1), F.lit("stop")).otherwise(F.col("kind"))).drop("_r")
