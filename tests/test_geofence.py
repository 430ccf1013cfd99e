"""Visits checked against a ping-by-ping model of the geofence state machine."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fleetlane.operators import geofence
from fleetlane.sources.tables import read_table


def _hav(lat1, lon1, lat2, lon2):
    r = math.pi / 180
    a = math.sin((lat2 - lat1) * r / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lon2 - lon1) * r / 2) ** 2
    a = min(a, 1.0)
    return 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def model_visits(pings, stops, open_visits=None):
    """Sequential model: pings (vehicle, id, ts, lat, lon) valid only; stops
    (id, vehicle, lat, lon, radius) active only.  ``open_visits`` maps
    (vehicle, stop) -> latest arrival of a stored open visit."""
    by_vehicle = defaultdict(list)
    for p in pings:
        by_vehicle[p[0]].append(p)
    fences = defaultdict(list)
    for s in stops:
        fences[s[1]].append(s)
    closed, opened = [], []
    for v, ps in by_vehicle.items():
        ps.sort(key=lambda p: (p[2], p[1]))
        for sid, _v, slat, slon, rad in fences[v]:
            since = (open_visits or {}).get((v, sid))
            current = "stored" if since is not None else None
            for _v2, _pid, ts, lat, lon in ps:
                if current == "stored" and ts < since:
                    continue
                inside = _hav(float(lat), float(lon), float(slat), float(slon)) <= rad
                if inside and current is None:
                    current = ts
                elif not inside and current is not None:
                    if current == "stored":
                        closed.append((v, sid, ts))
                    else:
                        opened.append((v, sid, current, ts))
                    current = None
            if current not in (None, "stored"):
                opened.append((v, sid, current, None))
    return opened, closed


def _inputs(spark, folder):
    tel = read_table(spark, folder, "telemetry")
    stops = read_table(spark, folder, "stop_locations")
    pings = [tuple(r) for r in tel.filter("fix_valid").select("vehicle_id", "id", "recorded_at", "lat", "lon").collect()]
    fences = [tuple(r) for r in stops.filter("is_active").dropDuplicates(["id"])
              .select("id", "vehicle_id", "lat", "lon", "radius_m").collect()]
    return tel, stops, pings, fences


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_match_sequential_model(spark, data_root, scale):
    tel, stops, pings, fences = _inputs(spark, os.path.join(data_root, scale))
    want, _ = model_visits(pings, fences)
    got = geofence.geofence_visits(tel, stops).select("vehicle_id", "stop_location_id", "arrived_at", "departed_at")
    got = [tuple(r) for r in got.collect()]
    assert Counter(got) == Counter(want)
    ids = geofence.geofence_visits(tel, stops).select("id")
    assert ids.distinct().count() == ids.count()


def test_incremental_split_equals_whole(spark, sf001):
    tel, stops, pings, fences = _inputs(spark, sf001)
    cut = dt.datetime(2026, 3, 20)
    before = tel.filter(F.col("recorded_at") < F.lit(cut))
    after = tel.filter(F.col("recorded_at") >= F.lit(cut))
    stored = geofence.geofence_visits(before, stops)
    result = geofence.geofence_visits_incremental(stored, tel, stops, batch=after)
    whole = geofence.geofence_visits(tel, stops)
    cols = ["vehicle_id", "stop_location_id", "arrived_at", "departed_at", "location_name"]
    assert Counter(map(tuple, result.select(cols).collect())) == Counter(map(tuple, whole.select(cols).collect()))
    ids = result.select("id")
    assert ids.distinct().count() == ids.count()


def test_incremental_leaves_stored_fields_alone(spark):
    # Made-up vehicle 1 with one fence; a hand-edited open visit is closed by
    # the first outside ping and keeps its driver, loads and notes.
    stops = spark.createDataFrame(
        [(7, 1, "Depot", D("41.0"), D("29.0"), 100, "stop", True, dt.datetime(2026, 1, 1))],
        "id long, vehicle_id long, name string, lat decimal(10,7), lon decimal(10,7), radius_m int, "
        "kind string, is_active boolean, created_at timestamp")
    wp = spark.createDataFrame(
        [(50, 1, 9, "edited", D("41.0"), D("29.0"), D("12.5"), D("3.0"), dt.datetime(2026, 3, 1, 8), None, "note", 7)],
        "id long, vehicle_id long, driver_id long, location_name string, lat decimal(10,7), lon decimal(10,7), "
        "load_received_kg decimal(10,2), load_delivered_kg decimal(10,2), arrived_at timestamp, "
        "departed_at timestamp, notes string, stop_location_id long")
    t0 = dt.datetime(2026, 3, 1, 9)
    pings = [(1, 1, t0, D("41.0"), D("29.0")), (2, 1, t0 + dt.timedelta(minutes=1), D("41.01"), D("29.0")),
             (3, 1, t0 + dt.timedelta(minutes=2), D("41.0"), D("29.0")),
             (4, 1, dt.datetime(2026, 3, 1, 7), D("41.02"), D("29.0"))]
    tel = spark.createDataFrame(
        [(i, 1, v, la, lo, True, ts, ts) for i, v, ts, la, lo in pings],
        "id long, sensor_id long, vehicle_id long, lat decimal(10,7), lon decimal(10,7), fix_valid boolean, "
        "recorded_at timestamp, received_at timestamp")
    out = {r.id: r for r in geofence.geofence_visits_incremental(wp, tel, stops, batch=tel).collect()}
    assert out[50].departed_at == t0 + dt.timedelta(minutes=1)
    assert (out[50].driver_id, out[50].notes, str(out[50].load_received_kg)) == (9, "note", "12.50")
    new = [r for i, r in out.items() if i != 50]
    assert len(new) == 1 and new[0].id > 50 and new[0].arrived_at == t0 + dt.timedelta(minutes=2)
    assert new[0].departed_at is None and new[0].location_name == "Depot"
