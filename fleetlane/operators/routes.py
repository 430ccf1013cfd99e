"""What trucks and drivers did on the road: distance, runs, missed stops, overloads, work days, months.

A busy vehicle may own a large share of all pings and visits, so nothing here
sorts a vehicle's whole history in one task.  Rows are ordered inside a
``(vehicle, hour)`` or ``(vehicle, day)``, and a small table with one row per
such bucket carries sums and last values over to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlane.functions.dates import utc_date
from fleetlane.functions.scalars import haversine_m
from fleetlane.operators.geofence import BUCKET_MICROS
from fleetlane.operators.summaries import KEY, daily_telemetry_stats, daily_waypoint_stats


def distance_driven(telemetry: DataFrame) -> DataFrame:
    """Kilometres per vehicle and UTC day, from each valid-fix ping to the next.

    Pings are taken in ``(recorded_at, id)`` order; the way from one day's last
    ping to the next day's first counts for neither.  Returns ``vehicle_id,
    summary_date, fix_count, total_distance_km``; a single ping gives 0 km.
    """
    place = ("recorded_at", "id", "lat", "lon")
    within = Window.partitionBy("vehicle_id", "hour").orderBy(*place)
    pings = telemetry.filter(F.col("fix_valid")).select("vehicle_id", *place).withColumn(
        "hour", F.floor(F.unix_micros("recorded_at") / F.lit(BUCKET_MICROS)))
    steps = pings.withColumn("way", haversine_m(
        F.lag("lat").over(within), F.lag("lon").over(within), F.col("lat"), F.col("lon")))
    hours = steps.groupBy("vehicle_id", "hour").agg(
        F.count(F.lit(1)).alias("fixes"), F.sum("way").alias("way"),
        F.min(F.struct(*place)).alias("first"), F.max(F.struct(*place)).alias("last"))

    hours = hours.withColumn("summary_date", utc_date(F.col("first.recorded_at")))
    last = F.lag("last").over(Window.partitionBy(*KEY).orderBy("hour"))
    joined = hours.withColumn("before", last).withColumn("gap", haversine_m(
        F.col("before.lat"), F.col("before.lon"), F.col("first.lat"), F.col("first.lon")))
    return joined.groupBy(*KEY).agg(
        F.sum("fixes").alias("fix_count"),
        (F.sum(F.coalesce("way", F.lit(0.0)) + F.coalesce("gap", F.lit(0.0))) / 1000).alias("total_distance_km"))


def driver_activity(telemetry: DataFrame, waypoints: DataFrame, assignments: DataFrame) -> DataFrame:
    """What each driver did each day, by who was assigned to the vehicle on that date.

    Every driver assigned to a vehicle on a day with pings gets that whole
    vehicle-day, once however many assignments say so.  Days are summed before
    they meet the assignments, so the join sees one row per vehicle and day.
    """
    days = daily_telemetry_stats(telemetry).join(daily_waypoint_stats(waypoints), KEY, "left").select(
        *KEY, "telemetry_count", "motion_count", "max_speed_kmh", "waypoint_count", "total_load_kg")
    spans = assignments.filter(F.col("driver_id").isNotNull()).select(
        "vehicle_id", "driver_id", "assigned_date", "released_date").distinct()
    worked = days.join(spans, "vehicle_id").filter(
        (F.col("assigned_date") <= F.col("summary_date"))
        & (F.col("released_date").isNull() | (F.col("released_date") >= F.col("summary_date")))
    ).dropDuplicates(["driver_id", *KEY])
    return worked.groupBy("driver_id", F.col("summary_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.sum("telemetry_count").alias("telemetry_count"),
        F.sum(F.coalesce("waypoint_count", F.lit(0))).cast("long").alias("waypoint_count"),
        F.coalesce(F.sum("total_load_kg"), F.lit(0)).cast("decimal(14,2)").alias("total_load_kg"),
        F.sum("motion_count").alias("motion_count"),
        F.max("max_speed_kmh").alias("max_speed_kmh"))


def missed_stops(telemetry: DataFrame, stops: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Active stops that a vehicle on the road did not visit, per UTC day.

    A vehicle is on the road on days with a ping of any kind.  A stop is due
    from the day it was created; a visit counts for its day of arrival.
    ``last_visit_at`` is the latest arrival on an earlier day.
    """
    key = ["vehicle_id", "stop_location_id"]
    due = telemetry.select("vehicle_id", utc_date(F.col("recorded_at")).alias("day")).distinct().join(
        stops.filter(F.col("is_active")).dropDuplicates(["id"]).select(
            "vehicle_id", F.col("id").alias("stop_location_id"), F.col("name").alias("stop_name"), "kind",
            utc_date(F.col("created_at")).alias("since")), "vehicle_id",
    ).filter(F.col("since") <= F.col("day")).select(*key, "day", "stop_name", "kind", F.lit(True).alias("due"))
    visits = waypoints.filter(F.col("stop_location_id").isNotNull()).groupBy(
        *key, utc_date(F.col("arrived_at")).alias("day")).agg(F.max("arrived_at").alias("visited_at"))

    # one row per stop and day at most
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = due.join(visits, [*key, "day"], "full_outer").withColumn(
        "last_visit_at", F.max("visited_at").over(earlier))
    return days.filter(F.col("due") & F.col("visited_at").isNull()).select(
        "vehicle_id", F.col("day").alias("missed_date"), "stop_location_id", "stop_name", "kind", "last_visit_at")


def route_runs(waypoints: DataFrame, stops: DataFrame) -> DataFrame:
    """Collection runs: an ``end`` visit with the latest ``start`` visit before it.

    A repeated start replaces the one before it, and an end without a start
    since the previous end gives no run.  ``stop_count`` counts the ``stop``
    visits in between; loads add up over all visits of the run, whatever their
    kind.  Visits are taken in ``(arrived_at, id)`` order.
    """
    kinds = stops.dropDuplicates(["id"]).select(F.col("id").alias("stop_location_id"), "kind")
    visits = waypoints.join(kinds, "stop_location_id", "left").select(
        "vehicle_id", "id", "kind", "arrived_at", "departed_at", utc_date(F.col("arrived_at")).alias("day"),
        F.coalesce("load_received_kg", F.lit(0)).alias("received"),
        F.coalesce("load_delivered_kg", F.lit(0)).alias("delivered"),
        (F.coalesce("kind", F.lit("")) == "stop").cast("long").alias("stops"))
    sums = ("received", "delivered", "stops")

    # running sums, and the start or end visit before each visit, within its day
    within = Window.partitionBy("vehicle_id", "day").orderBy("arrived_at", "id")
    visits = visits.withColumns({f"{c}_so_far": F.sum(c).over(
        within.rowsBetween(Window.unboundedPreceding, 0)) for c in sums})
    turn = F.when(F.col("kind").isin("start", "end"), F.struct(
        "arrived_at", "id", "kind", "departed_at",
        *[(F.col(f"{c}_so_far") - F.col(c)).alias(c) for c in sums]))
    visits = visits.withColumn("turn", turn).withColumn(
        "before", F.last("turn", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)))

    # the same from day to day
    across = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy("vehicle_id", "day").agg(
        F.max("turn").alias("turn"), *[F.sum(c).alias(c) for c in sums])
    days = days.withColumns({f"{c}_offset": F.coalesce(F.sum(c).over(across), F.lit(0)) for c in sums})

    def moved(turn: str):
        return F.when(F.col(turn).isNotNull(), F.struct(
            f"{turn}.id", f"{turn}.kind", f"{turn}.departed_at",
            *[(F.col(f"{turn}.{c}") + F.col(f"{c}_offset")).alias(c) for c in sums]))

    days = days.withColumn("carried", F.last(moved("turn"), ignorenulls=True).over(across)).select(
        "vehicle_id", "day", "carried", *[f"{c}_offset" for c in sums])
    ends = visits.filter(F.col("kind") == "end").join(days, ["vehicle_id", "day"]).withColumn(
        "start", F.coalesce(moved("before"), "carried"))
    total = {c: F.col(f"{c}_so_far") + F.col(f"{c}_offset") - F.col(f"start.{c}") for c in sums}
    return ends.filter(F.col("start.kind") == "start").select(
        "vehicle_id", F.col("start.id").alias("start_waypoint_id"), F.col("id").alias("end_waypoint_id"),
        F.col("start.departed_at").alias("started_at"), F.col("arrived_at").alias("ended_at"),
        total["stops"].cast("long").alias("stop_count"),
        total["received"].cast("decimal(12,2)").alias("load_received_kg"),
        total["delivered"].cast("decimal(12,2)").alias("load_delivered_kg"))


def overload_episodes(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Unbroken runs of weighings above the vehicle's capacity.

    A weighing is a ping with a load, taken in ``(recorded_at, id)`` order.  A
    load up to the capacity ends the run, at the time of that weighing
    (``ended_at``, NULL while the truck is still overloaded).  Vehicles without
    a capacity above 0 give no rows.

    Each weighing is numbered by the weighings within the capacity before it.
    A number then stands for one run and the weighing that ends it, so both
    come out of one grouped pass that combines before its shuffle.
    """
    limits = vehicles.filter(F.col("capacity_kg") > 0).dropDuplicates(["id"]).select(
        F.col("id").alias("vehicle_id"), "capacity_kg")
    weighings = telemetry.filter(F.col("load_kg").isNotNull()).join(limits, "vehicle_id").select(
        "vehicle_id", "id", "recorded_at", "load_kg", (F.col("load_kg") > F.col("capacity_kg")).alias("over"),
        F.floor(F.unix_micros("recorded_at") / F.lit(BUCKET_MICROS)).alias("hour"))
    allowed = (~F.col("over")).cast("long")
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy("vehicle_id", "hour").orderBy("recorded_at", "id")
    numbered = weighings.withColumn("run", F.coalesce(F.sum(allowed).over(within.rowsBetween(*before)), F.lit(0)))
    hours = weighings.groupBy("vehicle_id", "hour").agg(F.sum(allowed).alias("allowed")).select(
        "vehicle_id", "hour", F.coalesce(F.sum("allowed").over(
            Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(*before)), F.lit(0)).alias("offset"))
    over, at = F.col("over"), F.struct("recorded_at", "id")
    runs = numbered.join(hours, ["vehicle_id", "hour"]).groupBy(
        "vehicle_id", (F.col("run") + F.col("offset")).alias("run")).agg(
        F.min(F.when(over, at)).alias("first"), F.max(F.when(over, F.col("recorded_at"))).alias("last_over_at"),
        F.max(F.when(~over, F.col("recorded_at"))).alias("ended_at"), F.count_if(over).alias("ping_count"),
        F.max(F.when(over, F.col("load_kg"))).alias("max_load_kg"))
    return runs.filter(F.col("ping_count") > 0).select(
        "vehicle_id", F.col("first.id").alias("first_telemetry_id"), F.col("first.recorded_at").alias("started_at"),
        "last_over_at", "ended_at", "ping_count", "max_load_kg")


def monthly_report(telemetry: DataFrame, vehicles: DataFrame, waypoints: DataFrame) -> DataFrame:
    """What each tenant's fleet did each UTC month: vehicles and days on the road, pings, distance, visits, loads.

    Pings and visits belong to the present owner of their vehicle; those of
    unknown vehicles are left out.  A visit counts for its month of arrival.
    Pings and visits are summed per vehicle before they meet the owners, so
    that join sees one row per vehicle and month.
    """
    key = ["vehicle_id", "month"]

    def month(day: str):
        return F.trunc(day, "month").alias("month")

    days = telemetry.groupBy("vehicle_id", utc_date(F.col("recorded_at")).alias("summary_date")).agg(
        F.count(F.lit(1)).alias("telemetry_count")).join(distance_driven(telemetry), KEY, "left")
    driven = days.groupBy("vehicle_id", month("summary_date")).agg(
        F.count(F.lit(1)).alias("vehicle_days"), F.sum("telemetry_count").alias("telemetry_count"),
        F.sum("total_distance_km").alias("total_distance_km"), F.lit(1).alias("vehicle_count"))
    visits = waypoints.select("vehicle_id", utc_date(F.col("arrived_at")).alias("day"),
                              "load_received_kg", "load_delivered_kg").groupBy("vehicle_id", month("day")).agg(
        F.count(F.lit(1)).alias("waypoint_count"), F.sum("load_received_kg").alias("load_received_kg"),
        F.sum("load_delivered_kg").alias("load_delivered_kg"))
    owners = vehicles.dropDuplicates(["id"]).select(F.col("id").alias("vehicle_id"), "user_id")
    kinds = {"vehicle_count": "long", "vehicle_days": "long", "telemetry_count": "long", "total_distance_km": "double",
             "waypoint_count": "long", "load_received_kg": "decimal(14,2)", "load_delivered_kg": "decimal(14,2)"}
    return driven.join(visits, key, "full_outer").join(owners, "vehicle_id").groupBy("user_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])
