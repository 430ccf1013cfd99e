"""Daily per-vehicle summaries and the driver lookup they carry.

``daily_summary`` answers "what did each vehicle do each day": ping statistics
(speed, readings, motion), visits and received load per vehicle and UTC
calendar day, with the driver current as of a date.  ``summary_upsert`` merges
freshly computed rows into the stored table the way the nightly job does.

Scale notes: both aggregations are plain ``groupBy`` so Spark combines
map-side before the shuffle; a vehicle that sends a third of all pings costs
one partial row per input partition, not one hot task.  The two aggregates
share the ``(vehicle_id, summary_date)`` partitioning, so joining them needs
no further exchange; the per-vehicle driver table is one row per vehicle and
is broadcast by adaptive execution once its measured size is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane import schemas
from fleetlane.functions.dates import date_lit, timestamp_lit, utc_date
from fleetlane.functions.scalars import exact_mean

KEY = ["vehicle_id", "summary_date"]

# Time ranges that a list of dates becomes in a scan's filter, at most.
SCAN_RANGES = 16
# Dates that a job lists, at most.
LISTED_DATES = 1000

# Measures a fresh summary overwrites on a stored key; the stored driver_id,
# total_distance_km, avg_load_kg and created_at are kept.
REFRESHED_MEASURES = (
    "avg_speed_kmh", "max_speed_kmh", "waypoint_count", "total_load_kg", "telemetry_count",
    "avg_temperature_c", "min_temperature_c", "max_temperature_c", "avg_humidity_pct",
    "avg_pressure_hpa", "motion_count", "avg_battery_mv",
)


def on_dates(df: DataFrame, date_col: Column, dates: Iterable | DataFrame | None,
                    ts_col: str | None = None) -> DataFrame:
    """Keep rows whose date is in ``dates`` (a list, or a one-column DataFrame).

    For a list, range filters on the raw timestamp column are added as well:
    unlike the derived date, Spark pushes them down to the Parquet scan, so
    row groups outside the requested days are skipped.
    """
    if dates is None:
        return df
    if isinstance(dates, DataFrame):
        keyed = df.withColumn("__d", date_col)
        return keyed.join(dates.select(F.col(dates.columns[0]).alias("__d")).distinct(),
                          "__d", "left_semi").drop("__d")
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    if not values:
        return df.limit(0)
    if ts_col is not None:
        df = df.filter(reduce(Column.__or__, [
            F.col(ts_col).between(timestamp_lit(dt.datetime.combine(first, dt.time.min)),
                                  timestamp_lit(dt.datetime.combine(last, dt.time.max)))
            for first, last in _date_ranges(values)]))
    return df.filter(date_col.isin(values))


def _date_ranges(dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last dates of at most ``SCAN_RANGES`` ranges that cover ``dates``.

    The widest gaps are left out, so a single ping dated decades ago does not
    make a scan read everything since.
    """
    days = sorted(set(dates))
    gaps = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[: SCAN_RANGES - 1]
    cuts = [0, *sorted(i for i in gaps if (days[i] - days[i - 1]).days > 1), len(days)]
    return [(days[a], days[b - 1]) for a, b in pairwise(cuts)]


def _hundredths(c: str) -> Column:
    return (F.col(c) * 100).cast("long")


def daily_totals(telemetry: DataFrame, dates=None) -> DataFrame:
    """Per vehicle and UTC day: counts, whole-number sums and extremes of its pings.

    Totals of different pings can be merged with :func:`merge_totals`, so a
    day's statistics never need its earlier pings again.
    """
    t = on_dates(telemetry, utc_date(F.col("recorded_at")), dates, "recorded_at")
    t = t.select(
        "vehicle_id", utc_date(F.col("recorded_at")).alias("summary_date"),
        "speed_kmh", "temperature_c", "humidity_pct", "pressure_hpa", "battery_mv", "motion",
    )
    return t.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("telemetry_count"),
        F.sum(_hundredths("speed_kmh")).alias("s_speed"), F.count("speed_kmh").alias("n_speed"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum(_hundredths("temperature_c")).alias("s_temp"), F.count("temperature_c").alias("n_temp"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.sum(_hundredths("humidity_pct")).alias("s_hum"), F.count("humidity_pct").alias("n_hum"),
        F.sum(_hundredths("pressure_hpa")).alias("s_pres"), F.count("pressure_hpa").alias("n_pres"),
        F.sum(F.col("battery_mv").cast("long")).alias("s_batt"), F.count("battery_mv").alias("n_batt"),
        F.count_if(F.col("motion")).alias("motion_count"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per vehicle and day from any number of :func:`daily_totals` rows."""
    ways = {"max": F.max, "min": F.min}
    return totals.groupBy(*KEY).agg(*[ways.get(c[:3], F.sum)(c).alias(c) for c in totals.columns if c not in KEY])


def daily_telemetry_stats(telemetry: DataFrame, dates=None) -> DataFrame:
    """Per vehicle and UTC day: ping count, speed, readings and motion.

    Speeds cover non-NULL values and are 0 when there are none; reading
    averages, minima and maxima are NULL when there are none.  Every row
    counts, repeated and invalid-fix pings included.  Means are exact and
    rounded once, half away from zero, to the column's scale.
    """
    return stats_of_totals(daily_totals(telemetry, dates))


def stats_of_totals(totals: DataFrame) -> DataFrame:
    """The statistics of :func:`daily_telemetry_stats`, from totals."""
    return totals.select(
        *KEY,
        F.coalesce((exact_mean(F.col("s_speed"), F.col("n_speed")) / 100).cast("decimal(7,2)"),
                   F.lit(0).cast("decimal(7,2)")).alias("avg_speed_kmh"),
        F.coalesce(F.col("max_speed_kmh"), F.lit(0).cast("decimal(7,2)")).alias("max_speed_kmh"),
        F.col("telemetry_count").cast("int").alias("telemetry_count"),
        (exact_mean(F.col("s_temp"), F.col("n_temp")) / 100).cast("decimal(6,2)").alias("avg_temperature_c"),
        "min_temperature_c", "max_temperature_c",
        (exact_mean(F.col("s_hum"), F.col("n_hum")) / 100).cast("decimal(5,2)").alias("avg_humidity_pct"),
        (exact_mean(F.col("s_pres"), F.col("n_pres")) / 100).cast("decimal(7,2)").alias("avg_pressure_hpa"),
        F.col("motion_count").cast("int").alias("motion_count"),
        exact_mean(F.col("s_batt"), F.col("n_batt")).cast("int").alias("avg_battery_mv"),
    )


def daily_waypoint_stats(waypoints: DataFrame, dates=None) -> DataFrame:
    """Per vehicle and UTC arrival day: number of visits and received load.

    Open and hand-entered visits count; delivered load does not.
    """
    w = on_dates(waypoints, utc_date(F.col("arrived_at")), dates, "arrived_at")
    w = w.select("vehicle_id", utc_date(F.col("arrived_at")).alias("summary_date"), "load_received_kg")
    return w.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("int").alias("waypoint_count"),
        F.sum("load_received_kg").cast("decimal(12,2)").alias("total_load_kg"),
    )


def active_driver(assignments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each vehicle's driver as of a date.

    Among assignments still open or released on or after ``as_of``, the one
    with the latest ``assigned_date`` wins, ties to the larger id.  There is
    no lower bound, so an assignment starting after ``as_of`` qualifies.
    Vehicles without such an assignment are absent.
    """
    eligible = assignments.filter(
        F.col("released_date").isNull() | (F.col("released_date") >= date_lit(as_of))
    )
    best = eligible.groupBy("vehicle_id").agg(
        F.max_by(F.struct("driver_id", "id"), F.struct("assigned_date", "id")).alias("b")
    )
    return best.select(
        "vehicle_id",
        F.col("b.driver_id").alias("driver_id"),
        F.col("b.id").alias("assignment_id"),
    )


def daily_summary(telemetry: DataFrame, waypoints: DataFrame, assignments: DataFrame,
                  as_of, now, dates=None) -> DataFrame:
    """One summary row per vehicle and UTC day that has pings.

    Ping statistics come from :func:`daily_telemetry_stats`; visit count and
    received load from :func:`daily_waypoint_stats` (0 when none); the driver
    is :func:`active_driver` at ``as_of``.  A day with visits but no pings
    gives no row.  ``total_distance_km`` and ``avg_load_kg`` are not computed
    and stay NULL; ``created_at`` is ``now``.  ``dates`` restricts the days
    (a list of dates or a one-column DataFrame of dates), which is how
    backfills and refreshes recompute only what they need.
    """
    return summaries_of_totals(daily_totals(telemetry, dates), waypoints, assignments, as_of, now, dates)


def summaries_of_totals(totals: DataFrame, waypoints: DataFrame, assignments: DataFrame,
                        as_of, now, dates=None) -> DataFrame:
    """:func:`daily_summary` of the days whose pings add up to ``totals``."""
    stats = stats_of_totals(totals)
    visits = daily_waypoint_stats(waypoints, dates)
    drivers = active_driver(assignments, as_of).select("vehicle_id", "driver_id")
    joined = stats.join(visits, KEY, "left").join(drivers, "vehicle_id", "left")
    out = joined.select(
        "vehicle_id", "driver_id", "summary_date", "avg_speed_kmh", "max_speed_kmh",
        F.lit(None).cast("decimal(10,2)").alias("total_distance_km"),
        F.coalesce("waypoint_count", F.lit(0)).alias("waypoint_count"),
        F.coalesce("total_load_kg", F.lit(0).cast("decimal(12,2)")).alias("total_load_kg"),
        F.lit(None).cast("decimal(10,2)").alias("avg_load_kg"),
        "telemetry_count", "avg_temperature_c", "min_temperature_c", "max_temperature_c",
        "avg_humidity_pct", "avg_pressure_hpa", "motion_count", "avg_battery_mv",
        timestamp_lit(now).alias("created_at"),
    )
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.DAILY_SUMMARIES.fields])


def summary_upsert(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh summaries into the stored ones on ``(vehicle_id, summary_date)``.

    A stored key takes the fresh measures (a fresh NULL overwrites) and keeps
    its driver, distance, average load and creation time; a new key is added
    as computed; stored rows without a fresh row stay unchanged.  Repeated
    stored copies of one key collapse to one row.  Applying the same fresh
    rows twice gives the same table.
    """
    cols = schemas.columns(schemas.DAILY_SUMMARIES)
    old = existing.dropDuplicates(KEY).select(*KEY, F.struct(*cols).alias("o"), F.lit(True).alias("_o"))
    new = fresh.select(*KEY, F.struct(*cols).alias("n"), F.lit(True).alias("_n"))
    both = old.join(new, KEY, "full_outer")
    matched = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    out = []
    for c in cols:
        if c in KEY:
            out.append(F.col(c))
        elif c in REFRESHED_MEASURES:
            out.append(F.when(F.col("_n").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            out.append(F.when(matched | F.col("_n").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    return both.select(out)


def summary_lookup(summaries: DataFrame, date, vehicle_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Stored summaries of one date, optionally for a list of vehicles, as stored."""
    out = summaries.filter(F.col("summary_date") == date_lit(date))
    if vehicle_ids is None:
        return out
    if isinstance(vehicle_ids, DataFrame):
        ids = vehicle_ids.select(F.col(vehicle_ids.columns[0]).alias("vehicle_id"))
        return out.join(ids, "vehicle_id", "left_semi")
    return out.filter(F.col("vehicle_id").isin(list(vehicle_ids)))


def touched_dates(pings: DataFrame) -> DataFrame:
    """Distinct UTC dates of the pings' ``recorded_at``, one column ``summary_date``."""
    return pings.select(utc_date(F.col("recorded_at")).alias("summary_date")).distinct()


def touched_date_list(pings: DataFrame) -> list[dt.date] | DataFrame:
    """The touched dates, as a list if there are at most ``LISTED_DATES``.

    A list lets a recomputation push time ranges into its scans.  Devices can
    claim any date, though, so more dates stay a table, which is joined.
    """
    dates = touched_dates(pings)
    some = dates.limit(LISTED_DATES + 1).collect()
    return sorted(r[0] for r in some) if len(some) <= LISTED_DATES else dates


def summary_refresh(existing: DataFrame, new_pings: DataFrame, telemetry: DataFrame,
                    waypoints: DataFrame, assignments: DataFrame, as_of, now) -> DataFrame:
    """Recompute every date touched by ``new_pings`` for all vehicles and upsert.

    ``telemetry`` must already contain ``new_pings``.  Dates not touched keep
    their stored rows, stale or not.
    """
    fresh = daily_summary(telemetry, waypoints, assignments, as_of, now, dates=touched_date_list(new_pings))
    return summary_upsert(existing, fresh)


def visit_dwell_stats(waypoints: DataFrame, stops: DataFrame) -> DataFrame:
    """Per linked stop and UTC day of arrival: visits, open and closed ones,
    and the dwell of closed visits in whole seconds (each visit's departure
    minus arrival, truncated): total, exact mean rounded half away from zero,
    and maximum.  Closed visits that depart before they arrive count as
    closed but add no dwell.  Visits without a stop link are left out.

    A grouped aggregate over visits, combined map-side, then one lookup of
    each stop's vehicle and name.
    """
    w = waypoints.filter(F.col("stop_location_id").isNotNull()).select(
        "stop_location_id", utc_date(F.col("arrived_at")).alias("visit_date"), "departed_at",
        F.when(F.col("departed_at") >= F.col("arrived_at"),
               F.expr("(unix_micros(departed_at) - unix_micros(arrived_at)) div 1000000")).alias("dwell_s"))
    agg = w.groupBy("stop_location_id", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("departed_at").isNull()).alias("open_visits"),
        F.count("departed_at").alias("closed_visits"),
        F.sum("dwell_s").alias("total_dwell_s"),
        F.count("dwell_s").alias("_n"),
        F.max("dwell_s").alias("max_dwell_s"))
    names = stops.select(F.col("id").alias("stop_location_id"), "vehicle_id", F.col("name").alias("stop_name")) \
        .dropDuplicates(["stop_location_id"])
    return agg.join(names, "stop_location_id", "left").select(
        "stop_location_id", "vehicle_id", "stop_name", "visit_date", "visits", "open_visits", "closed_visits",
        "total_dwell_s", exact_mean(F.col("total_dwell_s"), F.col("_n")).cast("long").alias("avg_dwell_s"),
        "max_dwell_s")
