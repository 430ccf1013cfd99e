"""Change-request rules on small hand-made tables (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fleetlane import schemas
from fleetlane.operators import changes

NOW = dt.datetime(2026, 3, 30)
P = changes.Params(now=NOW, as_of=dt.date(2026, 3, 30))
T0 = dt.datetime(2026, 1, 1)


@pytest.fixture()
def tables(spark):
    def mk(schema, rows):
        return spark.createDataFrame(rows, schema)

    return {
        "users": mk(schemas.USERS, [(1, "admin", "a@x", None, "admin", True, T0, None),
                                    (2, "cust", "c@x", "Cust", "customer", True, T0, None),
                                    (3, "other", "o@x", None, "customer", True, T0, None)]),
        "vehicles": mk(schemas.VEHICLES, [(10, 2, "AA 1", None, None, None, None, None, True, T0),
                                          (11, 3, "BB 2", None, None, None, None, None, True, T0)]),
        "drivers": mk(schemas.DRIVERS, [(20, 2, "Ann", "L1", None, None, True, T0),
                                        (21, 3, "Bob", "L1", None, None, True, T0)]),
        "sensors": mk(schemas.SENSORS, [(30, 10, "SN-A", None, True, T0, None)]),
        "stop_locations": mk(schemas.STOP_LOCATIONS, [(40, 10, "Yard", D("41"), D("29"), 50, "start", True, T0),
                                                      (41, 10, "Dump", D("41.1"), D("29"), 50, "end", True, T0)]),
        "vehicle_assignments": mk(schemas.VEHICLE_ASSIGNMENTS,
                                  [(50, 10, 20, dt.date(2026, 3, 1), None, None, T0)]),
        "waypoints": mk(schemas.WAYPOINTS, [(60, 10, None, "Yard", D("41"), D("29"), D("0"), D("0"),
                                             T0, None, None, 40)]),
        "telemetry": mk(schemas.TELEMETRY, [(70, 30, 10, D("41"), D("29"), None, None, True, None, None, None,
                                             None, None, None, None, None, None, None, T0, T0)]),
        "daily_summaries": mk(schemas.DAILY_SUMMARIES, []),
    }


def _reqs(spark, rows):
    return spark.createDataFrame(
        [(seq, actor, role, ent, act, target, route, body, NOW) for seq, actor, role, ent, act, target, route, body in rows],
        schemas.CHANGE_REQUESTS)


def _run(spark, tables, entity, action, rows):
    out = changes.run_change(entity, action, _reqs(spark, rows), tables, P)
    return {r.change_seq: (r.status, r.reason) for r in out["outcomes"].collect()}, out


def test_vehicle_insert_rules_and_conflicts(spark, tables):
    got, out = _run(spark, tables, "vehicles", "insert", [
        (1, 2, "customer", "vehicles", "insert", None, None, '{"plate": "CC 3", "capacity_kg": 0}'),
        (2, 2, "customer", "vehicles", "insert", None, None, '{"plate": "CC 3"}'),
        (3, 2, "customer", "vehicles", "insert", None, None, '{"plate": "AA 1"}'),
        (4, 2, "customer", "vehicles", "insert", None, None, '{"plate": "DD 4", "year": null}'),
        (5, 2, "customer", "vehicles", "insert", None, None, '{"plate": ""}'),
        (6, 2, "customer", "vehicles", "insert", None, None, '{"plate": "EE 5", "year": "1899"}'),
    ])
    assert got == {1: ("applied", None), 2: ("refused", "conflict"), 3: ("refused", "duplicate"),
                   4: ("refused", "invalid"), 5: ("refused", "invalid"), 6: ("refused", "invalid")}
    new = [r for r in out["vehicles"].collect() if r.plate == "CC 3"]
    assert len(new) == 1 and new[0].user_id == 2 and new[0].capacity_kg is None and new[0].id == 11 + 1


def test_patch_keeps_absent_and_clears_null(spark, tables):
    got, out = _run(spark, tables, "drivers", "patch", [
        (1, 2, "customer", "drivers", "patch", 20, None, '{"phone": "555", "license_no": null}'),
        (2, 2, "customer", "drivers", "patch", 21, None, '{"phone": "1"}'),
        (3, 1, "admin", "drivers", "patch", 21, None, '{"phone": "1"}'),
        (4, 3, "customer", "drivers", "patch", 21, None, '{}'),
    ])
    assert got == {1: ("applied", None), 2: ("refused", "not_found"), 3: ("refused", "not_found"),
                   4: ("refused", "invalid")}
    ann = [r for r in out["drivers"].collect() if r.id == 20][0]
    assert (ann.phone, ann.license_no, ann.full_name) == ("555", None, "Ann")


def test_guards_block_deletes_and_deactivation(spark, tables):
    got, _ = _run(spark, tables, "vehicles", "deactivate", [
        (1, 2, "customer", "vehicles", "deactivate", 10, None, "{}"),
        (2, 2, "customer", "vehicles", "deactivate", 11, None, "{}"),
        (3, 1, "admin", "vehicles", "deactivate", 99, None, "{}"),
    ])
    assert got == {1: ("refused", "blocked"), 2: ("refused", "forbidden"), 3: ("refused", "not_found")}
    got, _ = _run(spark, tables, "sensors", "delete", [(1, 2, "customer", "sensors", "delete", 30, None, "{}")])
    assert got == {1: ("refused", "blocked")}
    got, _ = _run(spark, tables, "drivers", "deactivate", [(1, 2, "customer", "drivers", "deactivate", 20, None, "{}")])
    assert got == {1: ("refused", "blocked")}


def test_stop_insert_demotes_and_delete_unlinks(spark, tables):
    got, out = _run(spark, tables, "stop_locations", "insert", [
        (1, 2, "customer", "stop_locations", "insert", None, None,
         '{"vehicle_id": 10, "name": "New", "lat": 41.2, "lon": 29, "kind": "start"}'),
        (2, 2, "customer", "stop_locations", "insert", None, None,
         '{"vehicle_id": 10, "name": "Newer", "lat": 41.3, "lon": 29, "kind": "start", "radius_m": 0}'),
        (3, 2, "customer", "stop_locations", "insert", None, None,
         '{"vehicle_id": 11, "name": "Theirs", "lat": 1, "lon": 2}'),
        (4, 2, "customer", "stop_locations", "insert", None, None,
         '{"vehicle_id": 10, "name": "Bad", "lat": 1, "lon": 2, "kind": "END"}'),
    ])
    assert got == {1: ("applied", None), 2: ("applied", None), 3: ("refused", "forbidden"), 4: ("refused", "invalid")}
    kinds = {r.name: (r.kind, r.radius_m) for r in out["stop_locations"].collect()}
    assert kinds["Newer"] == ("start", 5) and kinds["New"][0] == "stop" and kinds["Yard"][0] == "stop"
    assert kinds["Dump"][0] == "end"
    got, out = _run(spark, tables, "stop_locations", "delete",
                    [(1, 1, "admin", "stop_locations", "delete", 40, None, "{}")])
    assert got == {1: ("applied", None)}
    assert out["outcomes"].collect()[0].unlinked_waypoints == 1
    wp = out["waypoints"].collect()
    assert len(wp) == 1 and wp[0].stop_location_id is None
    assert {r.id for r in out["stop_locations"].collect()} == {41}


def test_assignments_end_and_reopen(spark, tables):
    got, out = _run(spark, tables, "vehicle_assignments", "end", [
        (1, 2, "customer", "vehicle_assignments", "end", 50, None, "{}"),
        (2, 1, "admin", "vehicle_assignments", "end", 50, None, "{}"),
    ])
    assert got == {1: ("applied", None), 2: ("refused", "not_found")}
    assert out["vehicle_assignments"].collect()[0].released_date == dt.date(2026, 3, 30)
    got, _ = _run(spark, tables, "vehicle_assignments", "insert", [
        (1, 2, "customer", "vehicle_assignments", "insert", None, None, '{"vehicle_id": 10, "driver_id": 20}'),
        (2, 3, "customer", "vehicle_assignments", "insert", None, None, '{"vehicle_id": 11, "driver_id": 20}'),
        (3, 3, "customer", "vehicle_assignments", "insert", None, None, '{"vehicle_id": 11, "driver_id": 21}'),
    ])
    assert got == {1: ("refused", "blocked"), 2: ("applied", None), 3: ("refused", "conflict")}


def test_batch_apply_reports_every_request(spark, tables):
    reqs = _reqs(spark, [
        (1, 1, "admin", "users", "insert", None, None, '{"username": "new", "email": "n@x", "role": "admin"}'),
        (2, 2, "customer", "users", "patch", None, None, '{"email": "o@x"}'),
        (3, 2, "customer", "vehicles", "delete", 10, None, "{}"),
        (4, 2, "customer", "waypoints", "delete", 60, 10, "{}"),
    ])
    out = changes.apply_change_batch(reqs, tables, P)
    got = {r.change_seq: (r.status, r.reason) for r in out["outcomes"].collect()}
    assert got == {1: ("applied", None), 2: ("refused", "duplicate"), 3: ("refused", "unsupported"),
                   4: ("applied", None)}
    users = {r.username: r.role for r in out["users"].collect()}
    assert users["new"] == "customer"
    assert out["waypoints"].count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_never_creates_a_breach_and_reports_every_request(spark, data_root, scale):
    import os

    from fleetlane.operators import quality
    from fleetlane.sources.tables import read_table

    folder = os.path.join(data_root, scale)
    names = ("users", "vehicles", "drivers", "sensors", "stop_locations", "vehicle_assignments",
             "telemetry", "waypoints", "daily_summaries")
    before = {n: read_table(spark, folder, n) for n in names}
    reqs = read_table(spark, folder, "change_requests")
    out = changes.apply_change_batch(reqs, before, P)
    seqs = [r.change_seq for r in out["outcomes"].collect()]
    assert sorted(seqs) == sorted(r.change_seq for r in reqs.collect())
    after = {n: out.get(n, before[n]) for n in names}
    assert set(out.snapshots) <= set(names)
    old = set(map(tuple, quality.constraint_audit(before).collect()))
    new = set(map(tuple, quality.constraint_audit(after).collect()))
    assert new - old == set(), sorted(new - old)[:10]


def test_absent_fields_take_defaults(spark, tables):
    got, out = _run(spark, tables, "vehicle_assignments", "insert", [
        (1, 3, "customer", "vehicle_assignments", "insert", None, None, '{"vehicle_id": 11, "driver_id": 21}'),
    ])
    assert got == {1: ("applied", None)}
    row = [r for r in out["vehicle_assignments"].collect() if r.vehicle_id == 11][0]
    assert row.assigned_date == dt.date(2026, 3, 30) and row.released_date is None and row.notes is None
    got, _ = _run(spark, tables, "vehicles", "insert", [
        (1, 2, "customer", "vehicles", "insert", None, None, '{"brand": "NoPlate"}'),
    ])
    assert got == {1: ("refused", "invalid")}


def test_bad_values_are_refused(spark, tables):
    def codes(entity, action, target, route, bodies):
        rows = [(i, 2, "customer", entity, action, target, route, b) for i, b in enumerate(bodies)]
        return [v for _, v in sorted(_run(spark, tables, entity, action, rows)[0].items())]

    here = '"lat": 41, "lon": 29, "arrived_at": "2026-03-20T10:00:00Z"'
    assert codes("waypoints", "insert", None, 10, [
        "{" + here + ', "driver_id": "abc"}', '{"lat": 41, "lon": 29, "arrived_at": "12:30"}',
        "{" + here + ', "load_received_kg": "abc"}', "{" + here + ', "load_received_kg": "12.5"}',
    ]) == [("refused", "not_found"), ("refused", "invalid"), ("refused", "invalid"), ("applied", None)]
    assert codes("waypoints", "patch", 60, 10, ['{"lat": "abc"}', '{"load_delivered_kg": ""}']) == [("refused", "invalid")] * 2
    assert codes("stop_locations", "patch", 40, None, ['{"radius_m": "abc"}']) == [("refused", "invalid")]
    assert codes("drivers", "insert", None, None, [
        '{"full_name": "A", "birth_date": "1990"}', '{"full_name": "A", "birth_date": "1990-05-12Tgarbage"}',
        '{"full_name": "A", "birth_date": "1990-05-12"}']) == [("refused", "invalid")] * 2 + [("applied", None)]


def test_conflicts_do_not_depend_on_the_order_of_keys(spark):
    rows = [(1, "a", 1, None), (2, "a", 2, None), (3, "b", 2, None)]
    df = spark.createDataFrame(rows, "change_seq long, p string, q int, reason string")
    for keys in (("p", "q"), ("q", "p")):
        lost = changes.losers(changes.claims_of(df, [(k, k, True) for k in keys]))
        assert {r.change_seq for r in changes.decide(df, lost).where("reason is null").collect()} == {1}


def test_conflicts_across_the_operations_of_a_batch(spark, tables):
    # made-up requests; of each pair, both would pass alone
    free = tables["drivers"].union(spark.createDataFrame(
        [(22, 2, "Cem", None, None, None, True, T0), (23, 2, "Deniz", None, None, None, True, T0)], schemas.DRIVERS))
    vehicles = tables["vehicles"].union(spark.createDataFrame(
        [(i, 2, f"V {i}", None, None, None, None, None, True, T0) for i in (12, 13, 14)], schemas.VEHICLES))
    ended = tables["vehicle_assignments"].union(spark.createDataFrame(
        [(51, 14, 20, dt.date(2026, 2, 1), dt.date(2026, 2, 9), None, T0)], schemas.VEHICLE_ASSIGNMENTS))
    before = tables | {"drivers": free, "vehicles": vehicles, "vehicle_assignments": ended}
    me = (2, "customer")
    reqs = _reqs(spark, [
        (1, *me, "vehicles", "insert", None, None, '{"plate": "ZZ"}'),
        (2, *me, "vehicles", "patch", 10, None, '{"plate": "ZZ"}'),
        (3, *me, "drivers", "delete", 22, None, "{}"),
        (4, *me, "vehicle_assignments", "insert", None, None, '{"vehicle_id": 12, "driver_id": 22}'),
        (5, *me, "waypoints", "insert", None, 10,
         '{"driver_id": 23, "lat": 41, "lon": 29, "arrived_at": "2026-03-20T10:00:00Z"}'),
        (6, *me, "drivers", "delete", 23, None, "{}"),
        (7, *me, "vehicles", "deactivate", 13, None, "{}"),
        (8, *me, "sensors", "insert", None, None, '{"vehicle_id": 13, "serial_number": "SN-B"}'),
        (9, *me, "vehicle_assignments", "patch", 51, None, '{"released_date": null}'),
        (10, *me, "vehicle_assignments", "insert", None, None, '{"vehicle_id": 14, "driver_id": 20}'),
        (11, *me, "waypoints", "patch", 60, 10, '{"driver_id": 20}'),
        (12, *me, "waypoints", "delete", 60, 10, "{}"),
    ])
    out = changes.apply_change_batch(reqs, before, P)
    got = {r.change_seq: r.reason for r in out["outcomes"].collect()}
    assert got == {i: None if i % 2 else "conflict" for i in range(1, 13)}

    from fleetlane.operators import quality

    after = {n: out.get(n, before[n]) for n in before}
    assert set(quality.constraint_audit(after).collect()) <= set(quality.constraint_audit(before).collect())


def test_a_repeated_key_counts_once_in_any_session(spark, tables):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    got, out = _run(spark, tables, "vehicles", "patch", [
        (1, 2, "customer", "vehicles", "patch", 10, None, '{"plate": "QQ 1", "plate": "QQ 2"}')])
    assert got == {1: ("applied", None)}
    assert {r.id: r.plate for r in out["vehicles"].collect()} == {10: "QQ 2", 11: "BB 2"}


def test_changes_in_turn_see_the_ones_before(spark, tables):
    requests = _reqs(spark, [
        (1, 2, "customer", "vehicles", "deactivate", 10, None, "{}"),  # allowed once its unit is off
        (2, 2, "customer", "sensors", "deactivate", 30, None, "{}"),
        (3, 2, "customer", "sensors", "insert", None, None, '{"vehicle_id": 10, "serial_number": "SN-B"}'),
        (4, 2, "customer", "sensors", "deactivate", None, None, "{}"),
        (5, 3, "customer", "vehicles", "deactivate", 11, None, "{}"),
        (6, 3, "customer", "vehicles", "paint", 11, None, "{}")])
    written = []

    def write(name, df):
        written.append(name)
        return df.checkpoint()

    result = changes.apply_in_turn(requests, tables, P, write)
    got = {r.change_seq: (r.entity, r.action, r.status, r.reason) for r in result.outcomes.collect()}
    assert got[1] == ("vehicles", "deactivate", "refused", "blocked")  # the new unit is on
    assert got[2][2:] == got[3][2:] == got[5][2:] == ("applied", None) and got[6][3] == "unsupported"
    assert written == ["sensors", "sensors", "vehicles"]
    assert {r.id: r.is_active for r in result["vehicles"].collect()} == {10: True, 11: False}
