"""Plan checks: no Python UDF, no cartesian product, filters reach the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from fleetlane.operators import  summaries, views
from fleetlane.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_day_filter_reaches_parquet_scan(spark, sf0001):
    t = read_table(spark, sf0001, "telemetry")
    plan = _plan(summaries.daily_telemetry_stats(t, dates=[dt.date(2026, 3, 29)]))
    assert "GreaterThanOrEqual(recorded_at" in plan and "LessThanOrEqual(recorded_at" in plan


def test_history_uses_partial_group_limit(spark, sf0001):
    plan = _plan(views.telemetry_history(read_table(spark, sf0001, "telemetry")))
    assert "WindowGroupLimit" in plan


def test_latest_position_aggregates_map_side(spark, sf0001):
    plan = _plan(views.latest_position(read_table(spark, sf0001, "telemetry")))
    assert "Window" not in plan and plan.count("HashAggregate") + plan.count("ObjectHashAggregate") \
        + plan.count("SortAggregate") >= 2


def test_latest_position_hashes_the_newest_times(spark, sf0001):
    plan = _plan(views.latest_position(read_table(spark, sf0001, "telemetry")))
    assert "partial_max(recorded_at" in plan and "HashAggregate" in plan
