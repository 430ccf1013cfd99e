"""Jobs over a table folder: each function takes ``(spark, tables_dir)``.

A table folder holds ``<table>.parquet`` for every fleet table.  Each job
reads what it needs, runs one operator chain with the default parameters
below, and returns the result DataFrame.  Jobs whose purpose is to produce a
new version of a stored table (summaries, master data, visits) write that
snapshot to a fresh folder under the session's checkpoint directory and
return what they wrote, read back from storage; they never overwrite what
they read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlane import schemas
from fleetlane.operators import changes, geofence, ingest, quality, routes, summaries, views
from fleetlane.sources import store as fleet_store
from fleetlane.sources.raw import telemetry_parse as parse_raw
from fleetlane.sources.published import current, publish
from fleetlane.sources.tables import (
    conform,
    conform_legacy_telemetry as conform_legacy,
    materialize,
    new_snapshot_path,
    read_table,
    stream_path,
    table_path,
    write_snapshot,
)
from fleetlane.streaming import jobs as stream_jobs

# Default parameters of the jobs: the day after the observed month, a run at
# midnight UTC, one customer tenant and the administrator account.
AS_OF = dt.date(2026, 3, 30)
NOW = dt.datetime(2026, 3, 30, 0, 0, 0)
VIEWER_ID = 102
VIEWER_ROLE = "customer"
ADMIN_ID = 101


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day with pings: statistics, visits, load and driver."""
    return summaries.daily_summary(
        _t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "waypoints"),
        _t(spark, tables_dir, "vehicle_assignments"), AS_OF, NOW,
    )


def active_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's driver as of the default date."""
    return summaries.active_driver(_t(spark, tables_dir, "vehicle_assignments"), AS_OF)


# ------------------------------------------------------------------ ingest

def telemetry_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw messages as flat VARIANT fields; written as a landing table."""
    return materialize(spark, parse_raw(_t(spark, tables_dir, "raw_pings")), "landing")


def _ingest_into_new_store(spark: SparkSession, tables_dir: str) -> str:
    store = new_snapshot_path(spark, "store")
    ingest.ingest_batch(_t(spark, tables_dir, "raw_pings"), _t(spark, tables_dir, "sensors"), store, 0)
    return store


def telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all raw messages; returns the telemetry rows appended to the store."""
    return fleet_store.read_store_telemetry(spark, _ingest_into_new_store(spark, tables_dir))


def telemetry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of an ingest of all raw messages."""
    return fleet_store.read_store_quarantine(spark, _ingest_into_new_store(spark, tables_dir))


# Bytes that a merged file of the telemetry store may have, and portions that messages arrive in.
STORE_FILE_BYTES = 128 << 20
PORTIONS = 4


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored pings and then the raw messages, by time of arrival,
    to a telemetry store and merge its files; returns pings and files per date."""
    store = new_snapshot_path(spark, "store")
    fleet_store.append_telemetry(_t(spark, tables_dir, "telemetry"), store, 0)
    raw, sensors = (_t(spark, tables_dir, n) for n in ("raw_pings", "sensors"))
    arrived = F.unix_micros("received_at")
    cuts = raw.agg(F.percentile_approx(arrived, [i / PORTIONS for i in range(1, PORTIONS)])).first()[0] or []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True), 1):
        portion = raw if low is None else raw.filter(arrived > low)
        ingest.ingest_batch(portion if high is None else portion.filter(arrived <= high), sensors, store, i)
    before = materialize(spark, fleet_store.store_files(spark, store), "store_files")
    fleet_store.compact(spark, store, STORE_FILE_BYTES)
    both = before.withColumn("now", F.lit(False)).unionByName(
        fleet_store.store_files(spark, store).withColumn("now", F.lit(True)))
    return both.groupBy("recorded_date").agg(
        F.sum(F.when(F.col("now"), F.col("ping_count")).otherwise(0)).alias("ping_count"),
        F.count_if(~F.col("now")).alias("files_before"), F.count_if("now").alias("files_after"))


def conform_legacy_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old-layout export in the current telemetry schema."""
    legacy = spark.read.parquet(f"{tables_dir.rstrip('/')}/telemetry_legacy.parquet")
    return conform_legacy(legacy)


# ------------------------------------------------------------------- views

HISTORY_DAY = dt.date(2026, 3, 20)
SUMMARY_DAY = dt.date(2026, 3, 10)
USER_SEARCH_TERM = "  ka "


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ping of every vehicle, valid fix or not."""
    return views.latest_position(_t(spark, tables_dir, "telemetry"))


def telemetry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page (100 rows) of every vehicle's pings, newest first."""
    return views.telemetry_history(_t(spark, tables_dir, "telemetry"))


def waypoint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's 50 most recent visits with the linked stop's kind."""
    return views.waypoint_history(_t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "stop_locations"))


def vehicle_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.vehicle_sensors(_t(spark, tables_dir, "sensors"))


def vehicle_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.vehicle_stops(_t(spark, tables_dir, "stop_locations"))


def user_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users matching the default search term."""
    return views.user_search(_t(spark, tables_dir, "users"), USER_SEARCH_TERM)


def driver_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.driver_roster(_t(spark, tables_dir, "drivers"), VIEWER_ID)


def vehicle_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The administrator's list of all active vehicles with owner names."""
    return views.vehicle_roster(_t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "users"),
                                ADMIN_ID, "admin")


def assignment_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.assignment_details(_t(spark, tables_dir, "vehicle_assignments"),
                                    _t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "drivers"),
                                    VIEWER_ID)


def tenant_scope_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.tenant_scope(_t(spark, tables_dir, "telemetry"), "telemetry",
                              _t(spark, tables_dir, "vehicles"), VIEWER_ID, VIEWER_ROLE)


def tenant_scope_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.tenant_scope(_t(spark, tables_dir, "drivers"), "drivers",
                              _t(spark, tables_dir, "vehicles"), VIEWER_ID, VIEWER_ROLE)


def tenant_scope_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.tenant_scope(_t(spark, tables_dir, "vehicle_assignments"), "vehicle_assignments",
                              _t(spark, tables_dir, "vehicles"), VIEWER_ID, VIEWER_ROLE)


def entity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every change request naming a row, the row as its actor may see it.

    Each request's target is looked up in the table it names, scoped to the
    request's own actor; the result has one row per visible target:
    ``change_seq, entity, id, row`` (the row as JSON).
    """
    requests = _t(spark, tables_dir, "change_requests").filter("target_id IS NOT NULL")
    vehicles = _t(spark, tables_dir, "vehicles")
    parts = []
    for entity in ("drivers", "sensors", "stop_locations", "vehicle_assignments", "users"):
        rows = _t(spark, tables_dir, entity)
        reqs = requests.filter(F.col("entity") == entity)
        parts.append(views.entity_lookup_by_actor(rows, entity, reqs, vehicles))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.summary_lookup(_t(spark, tables_dir, "daily_summaries"), SUMMARY_DAY)


def fleet_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.fleet_overview(
        _t(spark, tables_dir, "vehicles"), _t(spark, tables_dir, "vehicle_assignments"),
        _t(spark, tables_dir, "drivers"), _t(spark, tables_dir, "telemetry"),
        _t(spark, tables_dir, "daily_summaries"), VIEWER_ID, VIEWER_ROLE, AS_OF, HISTORY_DAY,
    )


# ---------------------------------------------------------------- geofence

# Pings received at or after this instant form the batch that continues the
# stored visits in the incremental job: the last two observed days.
INCREMENTAL_SINCE = dt.datetime(2026, 3, 28, 0, 0, 0)


def geofence_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geofence.geofence_match(_t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "stop_locations"))


def geofence_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits rebuilt from the ping history, written in the waypoints layout."""
    visits = geofence.geofence_visits(_t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "stop_locations"))
    return materialize(spark, visits, "waypoints", schemas.WAYPOINTS)


def geofence_visits_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored visits continued with the pings received since the default instant;
    the whole new waypoints snapshot."""
    out = geofence.geofence_visits_incremental(
        _t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "telemetry"),
        _t(spark, tables_dir, "stop_locations"), since=INCREMENTAL_SINCE)
    return materialize(spark, out, "waypoints", schemas.WAYPOINTS)


def geofence_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits rebuilt from all pings with stored edits carried over by visit id."""
    out = geofence.geofence_repair(_t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "telemetry"),
                                   _t(spark, tables_dir, "stop_locations"))
    return materialize(spark, out, "waypoints", schemas.WAYPOINTS)


# ----------------------------------------------------------------- quality

def stop_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stop_visit_counts(_t(spark, tables_dir, "stop_locations"), _t(spark, tables_dir, "waypoints"))


def driver_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.driver_reference_counts(
        _t(spark, tables_dir, "drivers"), _t(spark, tables_dir, "vehicle_assignments"),
        _t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "daily_summaries"))


def sensor_ping_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sensor_ping_counts(_t(spark, tables_dir, "sensors"), _t(spark, tables_dir, "telemetry"))


AUDITED = ("users", "vehicles", "drivers", "sensors", "stop_locations", "vehicle_assignments",
           "telemetry", "waypoints", "daily_summaries")


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_audit({name: _t(spark, tables_dir, name) for name in AUDITED})


def stop_kind_demotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demote extra start and end stops; writes the new stop_locations snapshot
    and returns ``id, vehicle_id, kind_before, kind`` read back from it."""
    demoted = quality.stop_kind_demotion(_t(spark, tables_dir, "stop_locations"))
    written = materialize(spark, demoted, "stop_locations")
    return written.select("id", "vehicle_id", "kind_before", "kind")


# --------------------------------------------------------------- summaries

def _upsert_and_write(spark: SparkSession, tables_dir: str, fresh: DataFrame) -> DataFrame:
    merged = summaries.summary_upsert(_t(spark, tables_dir, "daily_summaries"), fresh)
    return materialize(spark, merged, "daily_summaries", schemas.DAILY_SUMMARIES,
                       sort_within=["summary_date", "vehicle_id"])


def nightly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the day before the default date and upsert it into the stored
    summaries; the whole new summaries snapshot."""
    fresh = summaries.daily_summary(
        _t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "waypoints"),
        _t(spark, tables_dir, "vehicle_assignments"), AS_OF, NOW, dates=[AS_OF - dt.timedelta(days=1)])
    return _upsert_and_write(spark, tables_dir, fresh)


def summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every date with pings and upsert all of them."""
    return _upsert_and_write(spark, tables_dir, daily_summary(spark, tables_dir))


def summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all raw messages, then recompute every date they touch for all
    vehicles over stored plus accepted pings, and upsert."""
    store = _ingest_into_new_store(spark, tables_dir)
    accepted = fleet_store.read_store_telemetry(spark, store)
    combined = _t(spark, tables_dir, "telemetry").unionByName(accepted)
    fresh = summaries.daily_summary(
        combined, _t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "vehicle_assignments"),
        AS_OF, NOW, dates=summaries.touched_date_list(accepted))
    return _upsert_and_write(spark, tables_dir, fresh)


def legacy_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the old-layout export to the telemetry store, each ping once and
    none that is stored already, and upsert the summaries of all its dates."""
    export = conform_legacy_telemetry(spark, tables_dir)
    telemetry = _t(spark, tables_dir, "telemetry")
    store = new_snapshot_path(spark, "store")
    new = export.dropDuplicates(["id"]).join(telemetry.select("id"), "id", "left_anti")
    # in ranges of time, so that a task writes few of the date partitions
    fleet_store.append_telemetry(new.repartitionByRange("recorded_at", "id"), store, 0)
    combined = telemetry.unionByName(fleet_store.read_store_telemetry(spark, store))
    fresh = summaries.daily_summary(
        combined, _t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "vehicle_assignments"),
        AS_OF, NOW, dates=summaries.touched_date_list(export))
    return _upsert_and_write(spark, tables_dir, fresh)


# ----------------------------------------------------------------- changes

CHANGE_TABLES = ("users", "vehicles", "drivers", "sensors", "stop_locations", "vehicle_assignments",
                 "waypoints", "telemetry", "daily_summaries")


def _change_inputs(spark: SparkSession, tables_dir: str):
    tables = {name: _t(spark, tables_dir, name) for name in CHANGE_TABLES}
    return _t(spark, tables_dir, "change_requests"), tables, changes.Params(now=NOW, as_of=AS_OF)


def _write_change_result(spark: SparkSession, result: changes.ChangeResult) -> DataFrame:
    """Write every new snapshot, several at a time, and the outcome table; return the outcomes."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda name: materialize(spark, result.snapshots[name], name, schemas.TABLES[name]), result.snapshots))
    return materialize(spark, result.outcomes, "change_outcomes")


def _run_change(spark: SparkSession, tables_dir: str, entity: str, action: str) -> DataFrame:
    reqs, tables, params = _change_inputs(spark, tables_dir)
    return _write_change_result(spark, changes.run_change(entity, action, reqs, tables, params))


def bulk_insert_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create vehicles from the batch's insert requests. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicles", "insert")


def bulk_patch_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply partial updates to vehicles. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicles", "patch")


def bulk_deactivate_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete vehicles without an active sensor. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicles", "deactivate")


def bulk_insert_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create drivers for the requesting tenants. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "drivers", "insert")


def bulk_patch_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply partial updates to tenants' drivers. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "drivers", "patch")


def bulk_deactivate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-delete drivers without an open assignment. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "drivers", "deactivate")


def bulk_delete_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-delete drivers nothing refers to. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "drivers", "delete")


def bulk_insert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Administrators create customer accounts. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "users", "insert")


def bulk_patch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users update their own email and full name. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "users", "patch")


def bulk_insert_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create geofences, then keep one start and one end per vehicle. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "stop_locations", "insert")


def bulk_patch_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update geofences, then keep one start and one end per vehicle. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "stop_locations", "patch")


def bulk_deactivate_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switch geofences off. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "stop_locations", "deactivate")


def bulk_delete_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-delete geofences, unlinking their visits. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "stop_locations", "delete")


def bulk_insert_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record visits by hand. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "waypoints", "insert")


def bulk_patch_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply partial updates to visits. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "waypoints", "patch")


def bulk_delete_waypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-delete visits. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "waypoints", "delete")


def bulk_insert_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register tracking units on the actors' own vehicles. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "sensors", "insert")


def bulk_patch_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply partial updates to tracking units. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "sensors", "patch")


def bulk_deactivate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switch tracking units off. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "sensors", "deactivate")


def bulk_delete_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-delete tracking units that never sent a stored ping. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "sensors", "delete")


def bulk_insert_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign drivers to the actors' active vehicles. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicle_assignments", "insert")


def bulk_patch_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change release dates or notes of assignments. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicle_assignments", "patch")


def assignment_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End open assignments as of the default date. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicle_assignments", "end")


def bulk_delete_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-delete assignments on the actors' vehicles. Writes the new snapshot; returns one outcome per request."""
    return _run_change(spark, tables_dir, "vehicle_assignments", "delete")


def change_requests_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole batch of change requests to every table; writes all new
    snapshots and returns one outcome per request."""
    reqs, tables, params = _change_inputs(spark, tables_dir)
    return _write_change_result(spark, changes.apply_change_batch(reqs, tables, params))


# --------------------------------------------------- tables changing together

def open_fleet(spark: SparkSession, tables_dir: str, folder: str) -> int:
    """Make ``folder`` a fleet folder that starts with the tables of ``tables_dir``; return its version."""
    version, tables = current(spark, folder)
    if version:
        return version
    names = [n for n in schemas.TABLES if n != "quarantine"]
    return publish(spark, folder, {n: current(spark, tables_dir)[1].get(n) or [table_path(tables_dir, n)] for n in names}, 0)


class _Snapshots:
    """New snapshots of some tables, to be published together."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = new_snapshot_path(self.spark, name)
        write_snapshot(conform(df, schemas.TABLES[name]), path)
        self.paths[name] = [path]
        return self.spark.read.schema(schemas.TABLES[name]).parquet(path)


def publish_changes(spark: SparkSession, folder: str, entities: tuple[str, ...] = changes.ENTITY_ORDER) -> DataFrame:
    """Let the change requests of a fleet folder take effect together.

    Each step checks its requests against the tables that the step before left
    (see :func:`fleetlane.operators.changes.apply_in_turn`), but readers of the
    folder see none of it until all changed tables are published at once.  If
    the job stops before that, the old tables stay in force.  Returns one
    outcome per request.
    """
    version, _ = current(spark, folder)
    reqs, tables, params = _change_inputs(spark, folder)
    new = _Snapshots(spark)
    result = changes.apply_in_turn(reqs.filter(F.col("entity").isin(*entities)) if entities != changes.ENTITY_ORDER else reqs,
                                   tables, params, new.write, entities)
    outcomes = materialize(spark, result.outcomes, "change_outcomes")
    publish(spark, folder, new.paths, version)
    return outcomes


def master_data_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the changes of a batch to all entities; returns every vehicle as
    the next reader of the fleet folder sees it."""
    folder = new_snapshot_path(spark, "fleet")
    open_fleet(spark, tables_dir, folder)
    publish_changes(spark, folder)
    return views.fleet_state({n: _t(spark, folder, n) for n in CHANGE_TABLES}, AS_OF)


def ingest_and_publish(spark: SparkSession, folder: str) -> None:
    """Ingest the raw messages of a fleet folder: accepted pings join its telemetry, refused ones its quarantine."""
    version, tables = current(spark, folder)
    judged = materialize(spark, ingest.outcome_rows(ingest.classify(
        _t(spark, folder, "raw_pings"), _t(spark, folder, "sensors"))), "judged_messages")
    _publish_judged(spark, folder, judged, version, tables.get("quarantine", []))


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quarantine of a fleet folder again with its sensors of today.

    Messages that are accepted now leave the quarantine for the telemetry in
    one switch of both tables, so each is recovered once, whenever the job
    stops or runs again.  The others stay, with today's reason.  Returns
    ``ingest_id, reason_before, reason_after, vehicle_id`` per refused message.
    """
    version, _ = current(spark, folder)
    judged = materialize(spark, ingest.judge_again(
        _t(spark, folder, "quarantine"), _t(spark, folder, "sensors")), "judged_messages")
    _publish_judged(spark, folder, judged, version, [])
    accepted = F.col("reason").isNull()
    return judged.select("ingest_id", "reason_before", F.col("reason").alias("reason_after"),
                         F.when(accepted, F.col("vehicle_id")).alias("vehicle_id"))


def _publish_judged(spark: SparkSession, folder: str, judged: DataFrame, version: int, quarantine: list[str]) -> None:
    new = _Snapshots(spark)
    new.write("telemetry", ingest.accepted_rows(judged))
    new.write("quarantine", ingest.rejected_rows(judged))
    publish(spark, folder, {"telemetry": current(spark, folder)[1]["telemetry"] + new.paths["telemetry"],
                            "quarantine": quarantine + new.paths["quarantine"]}, version)


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw messages, let the changes to tracking units take effect,
    and recover refused messages; one row per message refused at first."""
    folder = new_snapshot_path(spark, "fleet")
    open_fleet(spark, tables_dir, folder)
    ingest_and_publish(spark, folder)
    publish_changes(spark, folder, ("sensors",))
    return replay_quarantine(spark, folder)


# --------------------------------------------------------------- streaming

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_snapshot_path(spark, f"{name}_store"), new_snapshot_path(spark, f"{name}_checkpoint")


def telemetry_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw messages through ingest until all available input is
    processed; returns the telemetry rows appended over the whole stream."""
    store, checkpoint = _stream_paths(spark, "stream_ingest")
    stream_jobs.stream_ingest(spark, stream_path(tables_dir, "raw_pings"),
                              lambda: _t(spark, tables_dir, "sensors"), store, checkpoint)
    return fleet_store.read_store_telemetry(spark, store)


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw messages, keeping daily summaries current; returns the
    summaries once all available input is processed."""
    store, checkpoint = _stream_paths(spark, "stream_summary")

    def tables():
        return {n: _t(spark, tables_dir, n) for n in
                ("telemetry", "waypoints", "vehicle_assignments", "sensors", "daily_summaries")}

    stream_jobs.stream_daily_summary(spark, stream_path(tables_dir, "raw_pings"), tables, store, checkpoint,
                                     AS_OF, NOW)
    out = stream_jobs.latest_summaries(spark, store)
    return out if out is not None else _t(spark, tables_dir, "daily_summaries")


def geofence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored pings through arrival/departure detection starting
    from the stored waypoints; returns the waypoints afterwards."""
    store, checkpoint = _stream_paths(spark, "stream_geofence")

    def tables():
        return {n: _t(spark, tables_dir, n) for n in ("waypoints", "stop_locations")}

    stream_jobs.stream_geofence(spark, stream_path(tables_dir, "telemetry"), tables, store, checkpoint)
    out = stream_jobs.latest_waypoints(spark, store)
    return out if out is not None else _t(spark, tables_dir, "waypoints")


def live_fleet_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw messages through ingest, visits and summaries; returns
    the waypoints afterwards."""
    store, checkpoint = _stream_paths(spark, "live_fleet")

    def tables():
        return {n: _t(spark, tables_dir, n) for n in
                ("telemetry", "waypoints", "vehicle_assignments", "sensors", "stop_locations", "daily_summaries")}

    stream_jobs.stream_live_fleet(spark, stream_path(tables_dir, "raw_pings"), tables, store, checkpoint, AS_OF, NOW)
    out = stream_jobs.latest_waypoints(spark, store)
    return out if out is not None else _t(spark, tables_dir, "waypoints")


def live_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw messages, keeping every vehicle's latest position
    current; returns the positions once all available input is processed."""
    store, checkpoint = _stream_paths(spark, "live_positions")
    stream_jobs.stream_positions(spark, stream_path(tables_dir, "raw_pings"), lambda: {
        n: _t(spark, tables_dir, n) for n in ("telemetry", "sensors")}, store, checkpoint)
    out = stream_jobs.latest_positions(spark, store)
    return out if out is not None else latest_position(spark, tables_dir)


def late_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-fix pings that arrived after a later-recorded ping of their vehicle."""
    return geofence.late_pings(_t(spark, tables_dir, "telemetry"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused raw messages per reason, device and day of arrival."""
    return ingest.quarantine_summary(_t(spark, tables_dir, "raw_pings"), _t(spark, tables_dir, "sensors"))


def visit_dwell_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and dwell time per stop and day of arrival."""
    return summaries.visit_dwell_stats(_t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "stop_locations"))


def distance_driven(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres each vehicle drove each day."""
    return routes.distance_driven(_t(spark, tables_dir, "telemetry"))


def driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each driver did each day, by the assignments valid on that date."""
    return routes.driver_activity(_t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "waypoints"),
                                  _t(spark, tables_dir, "vehicle_assignments"))


def missed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stops that a vehicle on the road did not visit, per day."""
    return routes.missed_stops(_t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "stop_locations"),
                               _t(spark, tables_dir, "waypoints"))


def route_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection runs from route start to route end, with stops served and loads."""
    return routes.route_runs(_t(spark, tables_dir, "waypoints"), _t(spark, tables_dir, "stop_locations"))


def overload_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of weighings above the vehicle's capacity."""
    return routes.overload_episodes(_t(spark, tables_dir, "telemetry"), _t(spark, tables_dir, "vehicles"))


def ping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pings and those of the old export that are not stored, once each, as one table."""
    telemetry = _t(spark, tables_dir, "telemetry")
    export = conform_legacy_telemetry(spark, tables_dir).dropDuplicates(["id"])
    return telemetry.unionByName(export.join(telemetry.select("id"), "id", "left_anti"))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each tenant's fleet did each month, over pings of the old and the current layout."""
    return routes.monthly_report(ping_history(spark, tables_dir), _t(spark, tables_dir, "vehicles"),
                                 _t(spark, tables_dir, "waypoints"))
