"""Tables of a fleet folder change together, and refused messages are recovered once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fleetlane.plans import jobs
from fleetlane.sources.published import current, publish
from fleetlane.sources.tables import read_table


def test_readers_follow_the_newest_version(spark, sf0001, tmp_path):
    folder = str(tmp_path / "fleet")
    assert jobs.open_fleet(spark, sf0001, folder) == jobs.open_fleet(spark, sf0001, folder) == 1
    users, drivers = (read_table(spark, folder, n) for n in ("users", "drivers"))
    count = users.count()
    for name, df in (("users", users.limit(1)), ("drivers", drivers.limit(2))):
        df.write.parquet(str(tmp_path / name))
    assert publish(spark, folder, {n: [str(tmp_path / n)] for n in ("users", "drivers")}, onto=1) == 2
    assert [read_table(spark, folder, n).count() for n in ("users", "drivers")] == [1, 2]
    assert users.count() == count  # a job that is under way keeps its tables
    assert read_table(spark, folder, "vehicles").count() == read_table(spark, sf0001, "vehicles").count()
    with pytest.raises(ValueError, match="after version 1"):
        publish(spark, folder, {"users": [str(tmp_path / "drivers")]}, onto=1)
    assert current(spark, folder)[0] == 2


def test_changes_are_published_together(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path / "fleet")
    jobs.open_fleet(spark, sf0001, folder)
    with monkeypatch.context() as m:
        m.setattr(jobs, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.publish_changes(spark, folder)
    assert current(spark, folder)[0] == 1
    outcomes = jobs.publish_changes(spark, folder)
    assert outcomes.count() == read_table(spark, folder, "change_requests").count()
    added = outcomes.where("status = 'applied' and action = 'insert'").groupBy("entity").count().collect()
    assert current(spark, folder)[0] == 2 and added
    for r in added:  # no delete of these tables can take an added row away in the same batch
        if r.entity in ("users", "vehicles"):
            assert read_table(spark, folder, r.entity).count() == read_table(spark, sf0001, r.entity).count() + r["count"]
    state = jobs.views.fleet_state({n: read_table(spark, folder, n) for n in jobs.CHANGE_TABLES}, jobs.AS_OF)
    assert state.count() == read_table(spark, folder, "vehicles").count()
    visits = read_table(spark, folder, "waypoints").agg(F.count("*"), F.sum("load_received_kg")).first()
    assert tuple(visits) == tuple(state.agg(F.sum("visit_count"), F.sum("load_received_kg")).first())
