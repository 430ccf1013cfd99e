"""Manual edits survive a rebuild of visits; odd messages and searches are handled."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlane.operators import geofence, views
from fleetlane.sources.tables import read_table


def test_repair_keeps_every_manual_edit(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("waypoints", "telemetry", "stop_locations")}
    sums = [F.sum("load_received_kg"), F.sum("load_delivered_kg"), F.count("driver_id"), F.count("notes")]
    fixed = geofence.geofence_repair(t["waypoints"], t["telemetry"], t["stop_locations"]).cache()
    assert fixed.agg(*sums).first() == t["waypoints"].agg(*sums).first()
    assert fixed.count() == fixed.select("id").distinct().count()


def test_an_edit_follows_its_visit_when_the_arrival_moves(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("waypoints", "telemetry", "stop_locations")}
    visit = geofence.geofence_visits(t["telemetry"], t["stop_locations"]).where(
        "departed_at > arrived_at + interval 2 minutes").orderBy("id").limit(1)
    late = visit.withColumns({"id": F.lit(7).cast("long"), "notes": F.lit("gate code"),
                              "arrived_at": F.expr("arrived_at + interval 1 minute")}).select(t["waypoints"].columns)
    fixed = geofence.geofence_repair(late, t["telemetry"], t["stop_locations"])
    assert [r.arrived_at for r in fixed.where("notes = 'gate code' and id = 7").collect()] == [visit.first().arrived_at]


def test_search_takes_a_backslash_as_it_is(spark, sf001):
    users = read_table(spark, sf001, "users")
    named = users.limit(1).withColumns({"full_name": F.lit("A\\B"), "is_active": F.lit(True)})
    assert views.user_search(named, "a\\b").count() == 1 and views.user_search(named, "a\\\\b").count() == 0
