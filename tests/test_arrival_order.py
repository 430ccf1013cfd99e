"""Visits in order of arrival against a loop over single pings."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fleetlane import schemas
from fleetlane.operators import geofence

START = dt.datetime(2026, 3, 1)
PLACES = {1: 40.0, 2: 40.001, 3: 41.0}  # latitudes of three stops; the first two overlap
COLUMNS = ["vehicle_id", "stop_location_id", "arrived_at", "departed_at"]


def loop(waypoints, pings, stops):
    """``waypoints`` is a list of [vehicle, stop, arrived, departed]; changed in place."""
    for vehicle, _, at, lat, valid in sorted(pings, key=lambda p: p[1]):
        for stop, (owner, centre, active) in stops.items():
            if owner != vehicle or not active or not valid:
                continue
            mine = [w for w in waypoints if w[:2] == [vehicle, stop] and w[3] is None]
            if abs(lat - centre) < 0.0015:
                if not mine:
                    waypoints.append([vehicle, stop, at, None])
            elif mine and all(at >= w[2] for w in mine):
                for w in mine:
                    w[3] = at


def frames(spark, waypoints, pings, stops):
    def rows(values, schema):
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)

    from decimal import Decimal

    zero = Decimal(0)
    return (
        rows([dict(id=i, vehicle_id=v, stop_location_id=s, arrived_at=a, departed_at=d, lat=zero, lon=zero)
              for i, (v, s, a, d) in enumerate(waypoints)], schemas.WAYPOINTS),
        rows([dict(id=i, vehicle_id=v, recorded_at=at, lat=Decimal(str(lat)), lon=zero, fix_valid=valid)
              for v, i, at, lat, valid in pings], schemas.TELEMETRY),
        rows([dict(id=i, vehicle_id=v, name=f"stop {i}", lat=Decimal(str(c)), lon=zero, radius_m=167, kind="stop", is_active=a)
              for i, (v, c, a) in stops.items()], schemas.STOP_LOCATIONS))


@pytest.mark.parametrize("seed", range(4))
def test_visits_match_a_loop(spark, monkeypatch, seed):
    monkeypatch.setattr(geofence, "BUCKET_IDS", 16)
    rng = random.Random(seed)
    stops = {10 * v + k: (v, PLACES[k], k != 3 or v % 2 == 0) for v in range(1, 9) for k in PLACES}
    pings = []
    for i in range(1500):
        clock = i if rng.random() < 0.7 else i + rng.choice([-200, -30, -3, 0, 5, 400])
        lat = rng.choice([40.0, 40.0005, 40.0012, 40.002, 40.01, 41.0])
        pings.append((min(rng.randint(1, 14), 8), i, START + dt.timedelta(minutes=clock), lat, rng.random() < 0.95))
    before = [[v, s, START + dt.timedelta(minutes=rng.randint(-50, 300)), None]
              for s, (v, _, _) in stops.items() for _ in range(rng.choice([0, 0, 1, 2]))]
    before += [[1, 11, START, START + dt.timedelta(minutes=1)]]

    old, new, places = frames(spark, before, pings, stops)
    closed, opened = geofence.visits_by_arrival(old, new, places)
    ended = {(r.vehicle_id, r.stop_location_id): r.departed_at for r in closed.collect()}
    got = [(v, s, a, d or ended.get((v, s))) for v, s, a, d in before] + [tuple(r) for r in opened.select(COLUMNS).collect()]
    loop(before, pings, stops)
    assert Counter(got) == Counter(map(tuple, before))
    assert len(before) > 200


@pytest.mark.parametrize("span", [1, 4])
def test_ends_of_visits_are_found_across_spans_of_pings(spark, monkeypatch, span):
    monkeypatch.setattr(geofence, "SPAN", span)
    test_visits_match_a_loop(spark, monkeypatch, 10 + span)
