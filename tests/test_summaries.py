from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from fleetlane.operators import summaries
from fleetlane.plans import jobs, reference_sql


def test_daily_summary_matches_sql(spark, sf001):
    n = assert_same_rows(jobs.daily_summary(spark, sf001), sf001, reference_sql("daily_summary"))
    assert n > 0


def test_active_driver_matches_sql(spark, sf001):
    assert_same_rows(jobs.active_driver(spark, sf001), sf001, reference_sql("active_driver"))


def test_exact_mean_rounds_once(spark):
    # 1.005 is the exact mean of 1.00 and 1.01; a two-step rounding via six
    # places would be fine here, so also check a mean just below the half.
    rows = [(1, dt.datetime(2026, 3, 2, 1), Decimal("1.00")), (1, dt.datetime(2026, 3, 2, 2), Decimal("1.01")),
            (2, dt.datetime(2026, 3, 2, 1), Decimal("-1.00")), (2, dt.datetime(2026, 3, 2, 2), Decimal("-1.01")),
            (3, dt.datetime(2026, 3, 2, 1), Decimal("0.01")), (3, dt.datetime(2026, 3, 2, 2), Decimal("0.00")),
            (3, dt.datetime(2026, 3, 2, 3), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "vehicle_id long, recorded_at timestamp, temperature_c decimal(6,2)")
    for c, t in [("speed_kmh", "decimal(7,2)"), ("humidity_pct", "decimal(5,2)"),
                 ("pressure_hpa", "decimal(7,2)"), ("battery_mv", "int"), ("motion", "boolean")]:
        value = df["temperature_c"].cast(t) if c != "motion" else F.lit(None).cast("boolean")
        df = df.withColumn(c, value)
    out = {r.vehicle_id: r for r in summaries.daily_telemetry_stats(df).collect()}
    assert out[1].avg_temperature_c == Decimal("1.01")
    assert out[2].avg_temperature_c == Decimal("-1.01")
    assert out[3].avg_temperature_c == Decimal("0.00")
    assert out[1].avg_speed_kmh == Decimal("1.01")


def test_upsert_keeps_stored_fields_and_is_idempotent(spark, sf0001):
    from fleetlane.sources.tables import read_table

    existing = read_table(spark, sf0001, "daily_summaries")
    fresh = jobs.daily_summary(spark, sf0001)
    once = summaries.summary_upsert(existing, fresh)
    twice = summaries.summary_upsert(once, fresh)
    a = sorted(map(tuple, once.collect()), key=repr)
    b = sorted(map(tuple, twice.collect()), key=repr)
    assert a == b
    keys = once.groupBy("vehicle_id", "summary_date").count().filter("count > 1").count()
    assert keys == 0


def test_refresh_recomputes_touched_dates_only(spark, sf001):
    from pyspark.sql import functions as F

    from fleetlane.sources.tables import read_table

    out = jobs.summary_refresh(spark, sf001)
    stored = read_table(spark, sf001, "daily_summaries")
    raw_dates = {r[0] for r in jobs.telemetry_ingest(spark, sf001)
                 .select(F.to_date("recorded_at").alias("d")).distinct().collect()}
    untouched_out = out.filter(~F.col("summary_date").isin(list(raw_dates)))
    untouched_stored = stored.filter(~F.col("summary_date").isin(list(raw_dates))).dropDuplicates(
        ["vehicle_id", "summary_date"])
    assert sorted(map(tuple, untouched_out.collect()), key=repr) == \
        sorted(map(tuple, untouched_stored.collect()), key=repr)
    assert out.groupBy("vehicle_id", "summary_date").count().filter("count > 1").count() == 0
    touched = out.filter(F.col("summary_date").isin(list(raw_dates)))
    assert touched.count() >= jobs.daily_summary(spark, sf001).filter(
        F.col("summary_date").isin(list(raw_dates))).count()


def test_conform_table_fills_later_columns(spark):
    import datetime as dt

    from fleetlane.sources.tables import conform_table

    # Rows in made-up older layouts, without the columns added later.
    old_stops = spark.createDataFrame([(1, 2, "Yard", 41.0, 29.0, 50, True, dt.datetime(2025, 1, 1))],
                                      "id long, vehicle_id long, name string, lat double, lon double, "
                                      "radius_m int, is_active boolean, created_at timestamp")
    row = conform_table(old_stops, "stop_locations").first()
    assert row.kind == "stop" and str(row.lat) == "41.0000000"
    old_users = spark.createDataFrame([(1, "u", "e", True, dt.datetime(2025, 1, 1))],
                                      "id long, username string, email string, is_active boolean, created_at timestamp")
    row = conform_table(old_users, "users").first()
    assert row.role == "customer" and row.full_name is None and row.last_login is None


def test_far_dates_do_not_widen_the_scan():
    days = [dt.date(1970, 1, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 1), dt.date(9999, 12, 31)]
    assert summaries._date_ranges(days) == [
        (days[0], days[0]), (days[2], days[1]), (days[3], days[3])]
    many = [dt.date(2000, 1, 1) + dt.timedelta(days=2 * i) for i in range(100)]
    ranges = summaries._date_ranges(many)
    assert len(ranges) == summaries.SCAN_RANGES and all(any(a <= d <= b for a, b in ranges) for d in many)
